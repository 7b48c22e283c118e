-- Per merchant first and last charge, count, distinct cards and codes.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id)
SELECT merchant_id, min(date) AS first_date, max(date) AS last_date, count(*) AS txns,
  count(DISTINCT card_id) AS cards, count(DISTINCT mcc) AS mcc_count
FROM d GROUP BY merchant_id
