-- Current delivered label per transaction: latest received_at, then larger update_id.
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
)
SELECT transaction_id, arg_max(is_fraud, (received_at, update_id)) AS is_fraud,
       arg_max(update_id, (received_at, update_id)) AS update_id,
       max(received_at) AS received_at
FROM entries WHERE transaction_id IS NOT NULL AND is_fraud IS NOT NULL
GROUP BY transaction_id
