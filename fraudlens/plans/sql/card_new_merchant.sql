-- First use of each card at each merchant.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id)
SELECT id, card_id, merchant_id, date,
  row_number() OVER (PARTITION BY card_id, merchant_id ORDER BY date, id) = 1 AS first_visit
FROM d
