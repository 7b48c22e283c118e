-- Rate by the first three digits of the repaired zip.
WITH z AS (
  SELECT id, regexp_replace(zip, '\.0$', '') AS z FROM transactions
),
l AS (
  SELECT left(lpad(z.z, 5, '0'), 3) AS zip_prefix, lower(trim(f.is_fraud)) = 'yes' AS fraud
  FROM z JOIN fraud_labels f ON z.id = f.transaction_id WHERE regexp_full_match(z.z, '[0-9]{1,5}')
)
SELECT zip_prefix, count(*) AS total_txns, count(*) FILTER (WHERE fraud) AS fraud_txns,
  CAST((2000000 * count(*) FILTER (WHERE fraud) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS fraud_rate_pct
FROM l GROUP BY zip_prefix
ORDER BY fraud_rate_pct DESC, zip_prefix ASC
