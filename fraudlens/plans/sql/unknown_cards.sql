-- Cards used but missing from cards.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id)
SELECT card_id, count(*) AS txns, min(date) AS first_date, max(date) AS last_date
FROM d WHERE card_id NOT IN (SELECT id FROM cards) GROUP BY card_id
