-- Overall rate with the gate verdict (0.10 to 0.20 percent).
WITH l AS (SELECT CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id),
r AS (SELECT count(*) AS total_txns, count(*) FILTER (WHERE flag) AS fraud_txns,
        CASE WHEN count(*) > 0 THEN CAST((2000000 * count(*) FILTER (WHERE flag) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 END AS fraud_rate_pct FROM l)
SELECT total_txns, fraud_txns, fraud_rate_pct, coalesce(fraud_rate_pct BETWEEN 0.10 AND 0.20, false) AS passed FROM r
