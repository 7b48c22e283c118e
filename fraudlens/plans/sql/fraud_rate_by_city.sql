-- Top 20 (city, state) pairs with 1000+ labelled rows.
WITH l AS (
  SELECT t.merchant_city, t.merchant_state, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
)
SELECT merchant_city, merchant_state, count(*) AS total_txns,
       count(*) FILTER (WHERE flag) AS fraud_txns,
       CASE WHEN count(*) > 0 THEN CAST((2000000 * count(*) FILTER (WHERE flag) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 END AS fraud_rate_pct
FROM l GROUP BY merchant_city, merchant_state
HAVING count(*) >= 1000
ORDER BY fraud_rate_pct DESC, merchant_city ASC NULLS LAST, merchant_state ASC NULLS LAST
LIMIT 20
