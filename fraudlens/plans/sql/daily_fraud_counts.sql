-- Labelled and fraud counts per calendar day.
WITH l AS (
  SELECT CAST(t.date AS DATE) AS day, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
)
SELECT day, count(*) AS total_txns, count(*) FILTER (WHERE flag) AS fraud_txns
FROM l GROUP BY day ORDER BY day
