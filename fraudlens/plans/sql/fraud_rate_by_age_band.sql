-- Rate per holder age decade and gender.
WITH l AS (
  SELECT CAST(10 * floor(u.current_age / 10) AS BIGINT) AS age_band, u.gender, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
  JOIN users u ON t.client_id = u.id
)
SELECT age_band, gender, count(*) AS total_txns,
       count(*) FILTER (WHERE flag) AS fraud_txns,
       CASE WHEN count(*) > 0 THEN CAST((2000000 * count(*) FILTER (WHERE flag) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 END AS fraud_rate_pct
FROM l GROUP BY age_band, gender ORDER BY age_band NULLS LAST, gender NULLS LAST
