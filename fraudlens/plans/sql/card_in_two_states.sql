-- In-person charges within an hour of the card's previous one, in another state.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
p AS (
  SELECT id, card_id, date, merchant_state,
    lag(id) OVER w AS prev_id, lag(merchant_state) OVER w AS prev_state, lag(date) OVER w AS prev_date
  FROM d WHERE use_chip <> 'Online Transaction' AND merchant_state IS NOT NULL
  WINDOW w AS (PARTITION BY card_id ORDER BY date, id)
)
SELECT id, card_id, date, merchant_state, prev_id, prev_state,
  CAST(epoch_us(date) - epoch_us(prev_date) AS BIGINT) // 1000000 AS seconds_between
FROM p WHERE prev_state <> merchant_state AND date <= prev_date + INTERVAL 1 HOUR
