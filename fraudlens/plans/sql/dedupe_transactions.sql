-- One row per id (rows sharing an id are copies).
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id)
SELECT * FROM d
