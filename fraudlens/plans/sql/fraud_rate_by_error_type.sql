-- Rate per error kind; rows without kinds form the null kind.
WITH l AS (
  SELECT t.id, t.errors, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
),
k AS (
  SELECT l.flag, e.kind AS error_kind
  FROM l, LATERAL (
    SELECT DISTINCT trim(x) AS kind FROM unnest(string_split(coalesce(l.errors, ''), ',')) AS u(x)
    WHERE trim(x) <> ''
  ) e
  UNION ALL
  SELECT l.flag, NULL AS error_kind FROM l
  WHERE NOT EXISTS (SELECT 1 FROM unnest(string_split(coalesce(l.errors, ''), ',')) AS u(x) WHERE trim(x) <> '')
)
SELECT error_kind, count(*) AS total_txns,
       count(*) FILTER (WHERE flag) AS fraud_txns,
       CASE WHEN count(*) > 0 THEN CAST((2000000 * count(*) FILTER (WHERE flag) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 END AS fraud_rate_pct
FROM k GROUP BY error_kind
ORDER BY fraud_rate_pct DESC, error_kind ASC NULLS LAST
