-- Monthly labels as first reported and with the later deliveries.
WITH b AS (SELECT DISTINCT ON (update_id) update_id, received_at, payload FROM label_updates ORDER BY update_id),
v AS (SELECT * FROM b WHERE json_valid(payload) AND json_type(payload, '$.target') = 'OBJECT'),
e AS (
  SELECT v.update_id, v.received_at, k,
         json_extract_string(v.payload, '$.target."' || k || '"') AS val
  FROM v, unnest(json_keys(v.payload, '$.target')) AS u(k)
),
entries AS (
  SELECT update_id, received_at,
    CASE WHEN regexp_full_match(trim(k), '[+-]?[0-9]+') THEN TRY_CAST(trim(k) AS BIGINT) END AS transaction_id,
    CASE lower(trim(val)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_fraud
  FROM e
),
u AS (
  SELECT transaction_id, arg_max(is_fraud, (received_at, update_id)) AS upd_flag,
         arg_max(received_at, (received_at, update_id)) AS received_at
  FROM entries WHERE transaction_id IS NOT NULL AND is_fraud IS NOT NULL GROUP BY transaction_id
),
base AS (
  SELECT transaction_id,
    CASE WHEN bool_or(lower(trim(is_fraud)) = 'yes') THEN true WHEN bool_or(lower(trim(is_fraud)) = 'no') THEN false END AS base_flag
  FROM fraud_labels GROUP BY transaction_id
),
l AS (
  SELECT coalesce(u.transaction_id, base.transaction_id) AS id, base_flag AS f, coalesce(upd_flag, base_flag) AS n
  FROM base FULL OUTER JOIN u ON base.transaction_id = u.transaction_id
),
m AS (SELECT DISTINCT ON (id) id, CAST(date_trunc('month', date) AS DATE) AS month FROM transactions ORDER BY id),
c AS (
  SELECT month, count(f) AS first_labelled, count(*) FILTER (WHERE f) AS first_fraud,
    count(n) AS current_labelled, count(*) FILTER (WHERE n) AS current_fraud,
    count(*) FILTER (WHERE NOT f AND n) AS raised, count(*) FILTER (WHERE f AND NOT n) AS cleared,
    count(*) FILTER (WHERE f IS NULL AND n) AS new_fraud
  FROM m JOIN l USING (id) WHERE n IS NOT NULL GROUP BY month
)
SELECT *, CASE WHEN first_labelled > 0 THEN CAST((2000000 * first_fraud + first_labelled) // (2 * first_labelled) AS DOUBLE) / 10000 END AS first_rate_pct,
  CASE WHEN current_labelled > 0 THEN CAST((2000000 * current_fraud + current_labelled) // (2 * current_labelled) AS DOUBLE) / 10000 END AS current_rate_pct
FROM c
