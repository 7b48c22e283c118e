-- Ids dated over 7 days before the latest date of smaller ids.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
p AS (SELECT id, date, max(date) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_date FROM d)
SELECT id, date, prior_max_date, CAST(date_diff('second', date, prior_max_date) AS BIGINT) AS lateness_seconds
FROM p WHERE date < prior_max_date - INTERVAL 7 DAY
