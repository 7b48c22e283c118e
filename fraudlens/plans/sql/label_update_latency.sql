-- Per valid batch: entries, matches and whole days from charge to delivery.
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
t AS (SELECT DISTINCT ON (id) id, date FROM transactions ORDER BY id),
m AS (
  SELECT entries.*, t.date AS charged,
    CAST(trunc(date_diff('second', t.date, entries.received_at) / 86400.0) AS BIGINT) AS delay
  FROM entries LEFT JOIN t ON entries.transaction_id = t.id
),
p AS (
  SELECT update_id, count(*) AS entries, count(charged) AS matched, min(delay) AS min_delay_days,
         max(delay) AS max_delay_days, count(*) FILTER (WHERE is_fraud) AS yes_entries
  FROM m GROUP BY update_id
)
SELECT v.update_id, v.received_at, coalesce(p.entries, 0) AS entries, coalesce(p.matched, 0) AS matched,
       p.min_delay_days, p.max_delay_days, coalesce(p.yes_entries, 0) AS yes_entries
FROM v LEFT JOIN p ON v.update_id = p.update_id
