-- Each merchant's most frequent place and code; ties go to the lowest transaction id.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
z AS (SELECT *, regexp_replace(zip, '\.0$', '') AS digits FROM d),
t AS (
  SELECT id, merchant_id, merchant_city, merchant_state, mcc,
    CASE WHEN regexp_full_match(digits, '[0-9]{1,5}') THEN lpad(digits, 5, '0') END AS zip
  FROM z
),
p AS (SELECT merchant_id, merchant_city, merchant_state, zip, count(*) AS n, min(id) AS first FROM t GROUP BY ALL),
bp AS (SELECT DISTINCT ON (merchant_id) * FROM p ORDER BY merchant_id, n DESC, first),
c AS (SELECT merchant_id, mcc, count(*) AS n, min(id) AS first FROM t GROUP BY ALL),
bc AS (SELECT DISTINCT ON (merchant_id) * FROM c ORDER BY merchant_id, n DESC, first),
s AS (SELECT merchant_id, count(*) AS places, CAST(sum(n) AS BIGINT) AS txns FROM p GROUP BY merchant_id)
SELECT merchant_id, bp.merchant_city, bp.merchant_state, bp.zip, s.places, bc.mcc, m.description AS merchant_category, s.txns
FROM bp JOIN bc USING (merchant_id) JOIN s USING (merchant_id) LEFT JOIN mcc_codes m ON m.mcc_code = bc.mcc
