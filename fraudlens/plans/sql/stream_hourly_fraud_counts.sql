-- Final hourly labelled and fraud counts of the stream.
WITH l AS (
  SELECT date_trunc('hour', t.date) AS window_start, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
)
SELECT window_start, count(*) AS total_txns, count(*) FILTER (WHERE flag) AS fraud_txns
FROM l GROUP BY window_start
