-- Amount profile per flag with the exact lower median.
WITH l AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(t.amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(t.amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END AS a, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
)
SELECT flag AS is_fraud, count(*) AS txns,
       CASE WHEN count(a) > 0 THEN CAST(sign(sum(a)) * ((2 * abs(CAST(sum(a) * 100 AS HUGEINT)) + count(a)) // (2 * count(a))) AS DOUBLE) / 100 END AS avg_amount,
       CAST(quantile_disc(a, 0.5) AS DOUBLE) AS median_amount,
       CAST(max(a) AS DOUBLE) AS max_amount
FROM l GROUP BY flag
