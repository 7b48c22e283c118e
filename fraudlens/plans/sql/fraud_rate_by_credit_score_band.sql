-- Rate per 50-point credit score band.
WITH l AS (
  SELECT CAST(50 * floor(u.credit_score / 50) AS BIGINT) AS score_band, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
  JOIN users u ON t.client_id = u.id
)
SELECT score_band, count(*) AS total_txns,
       count(*) FILTER (WHERE flag) AS fraud_txns,
       CASE WHEN count(*) > 0 THEN CAST((2000000 * count(*) FILTER (WHERE flag) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 END AS fraud_rate_pct
FROM l GROUP BY score_band ORDER BY score_band NULLS LAST
