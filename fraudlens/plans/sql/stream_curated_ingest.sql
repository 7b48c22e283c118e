-- Final curated table of the stream: one row per id, with its day.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id)
SELECT *, CAST(date AS DATE) AS txn_date FROM d
