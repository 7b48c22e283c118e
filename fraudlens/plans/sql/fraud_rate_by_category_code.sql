-- Rate per category code with its description.
WITH l AS (
  SELECT t.mcc, m.description, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
  LEFT JOIN mcc_codes m ON t.mcc = m.mcc_code
)
SELECT mcc, any_value(description) AS description, count(*) AS total_txns,
       count(*) FILTER (WHERE flag) AS fraud_txns,
       CASE WHEN count(*) > 0 THEN CAST((2000000 * count(*) FILTER (WHERE flag) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 END AS fraud_rate_pct
FROM l GROUP BY mcc
ORDER BY fraud_rate_pct DESC, mcc ASC
