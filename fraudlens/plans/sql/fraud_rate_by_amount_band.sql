-- Rate per amount band.
WITH l AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(t.amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(t.amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END AS a, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
),
b AS (
  SELECT flag, CASE WHEN a IS NULL THEN NULL WHEN a < 0 THEN 'refund' WHEN a < 10 THEN '0-10'
    WHEN a < 50 THEN '10-50' WHEN a < 100 THEN '50-100' WHEN a < 500 THEN '100-500'
    WHEN a < 1000 THEN '500-1000' ELSE '1000+' END AS amount_band
  FROM l
)
SELECT amount_band, count(*) AS total_txns,
       count(*) FILTER (WHERE flag) AS fraud_txns,
       CASE WHEN count(*) > 0 THEN CAST((2000000 * count(*) FILTER (WHERE flag) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 END AS fraud_rate_pct
FROM b GROUP BY amount_band
