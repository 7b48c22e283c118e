-- Category codes used but missing from mcc_codes.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id)
SELECT mcc, count(*) AS txns, count(DISTINCT merchant_id) AS merchants
FROM d WHERE mcc NOT IN (SELECT mcc_code FROM mcc_codes) GROUP BY mcc
