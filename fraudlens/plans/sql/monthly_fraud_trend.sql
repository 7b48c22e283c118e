-- Monthly rate with a running fraud count.
WITH l AS (
  SELECT CAST(date_trunc('month', t.date) AS DATE) AS month, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
),
m AS (SELECT month, count(*) AS total_txns,
       count(*) FILTER (WHERE flag) AS fraud_txns,
       CASE WHEN count(*) > 0 THEN CAST((2000000 * count(*) FILTER (WHERE flag) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 END AS fraud_rate_pct FROM l GROUP BY month)
SELECT month, total_txns, fraud_txns, fraud_rate_pct,
       CAST(sum(fraud_txns) OVER (ORDER BY month) AS BIGINT) AS cumulative_fraud
FROM m ORDER BY month
