-- Counts per (category, month), per category, and in total.
WITH l AS (
  SELECT m.description AS merchant_category, CAST(date_trunc('month', t.date) AS DATE) AS month, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
  LEFT JOIN mcc_codes m ON t.mcc = m.mcc_code
)
SELECT 'category_month' AS level, merchant_category, month,
       count(*) AS total_txns, count(*) FILTER (WHERE flag) AS fraud_txns
FROM l GROUP BY merchant_category, month
UNION ALL
SELECT 'category', merchant_category, CAST(NULL AS DATE),
       count(*), count(*) FILTER (WHERE flag)
FROM l GROUP BY merchant_category
UNION ALL
SELECT 'all', CAST(NULL AS VARCHAR), CAST(NULL AS DATE), count(*), count(*) FILTER (WHERE flag)
FROM l
