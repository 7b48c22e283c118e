-- Previous charge on the card and seconds since it.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id)
SELECT id, card_id, date,
  lag(id) OVER w AS prev_id,
  CAST(date_diff('second', lag(date) OVER w, date) AS BIGINT) AS seconds_since_prev
FROM d
WINDOW w AS (PARTITION BY card_id ORDER BY date, id)
