-- Runs of two or more consecutive fraud-labelled charges per card.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
lab AS (
  SELECT transaction_id,
    CASE WHEN bool_or(lower(trim(is_fraud)) = 'yes') THEN true WHEN bool_or(lower(trim(is_fraud)) = 'no') THEN false END AS is_fraud
  FROM fraud_labels GROUP BY transaction_id
),
x AS (
  SELECT d.id, d.card_id, d.date, lab.is_fraud,
    row_number() OVER (PARTITION BY d.card_id ORDER BY d.date, d.id)
      - row_number() OVER (PARTITION BY d.card_id, lab.is_fraud ORDER BY d.date, d.id) AS grp
  FROM d JOIN lab ON d.id = lab.transaction_id WHERE lab.is_fraud IS NOT NULL
),
s AS (
  SELECT card_id, grp, arg_min(id, (date, id)) AS start_id, min(date) AS streak_start, max(date) AS streak_end,
         count(*) AS streak_len
  FROM x WHERE is_fraud GROUP BY card_id, grp
)
SELECT start_id, card_id, streak_start, streak_end, streak_len FROM s WHERE streak_len >= 2
