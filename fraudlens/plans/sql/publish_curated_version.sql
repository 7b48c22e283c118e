-- The staged version's rows and gate verdict; published when it passes.
WITH l AS (SELECT CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id),
r AS (SELECT CASE WHEN count(*) > 0 THEN CAST((2000000 * count(*) FILTER (WHERE flag) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 END AS fraud_rate_pct FROM l),
p AS (SELECT fraud_rate_pct, coalesce(fraud_rate_pct BETWEEN 0.10 AND 0.20, false) AS passed FROM r)
SELECT (SELECT count(*) FROM transactions) AS row_count, fraud_rate_pct, passed, passed AS published FROM p
