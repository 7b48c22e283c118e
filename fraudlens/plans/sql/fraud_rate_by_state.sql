-- Top 20 states with 1000+ labelled rows; null states excluded.
WITH l AS (
  SELECT t.merchant_state, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
)
SELECT merchant_state, count(*) AS total_txns,
       count(*) FILTER (WHERE flag) AS fraud_txns,
       CASE WHEN count(*) > 0 THEN CAST((2000000 * count(*) FILTER (WHERE flag) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 END AS fraud_rate_pct
FROM l WHERE merchant_state IS NOT NULL GROUP BY merchant_state
HAVING count(*) >= 1000
ORDER BY fraud_rate_pct DESC, merchant_state ASC
LIMIT 20
