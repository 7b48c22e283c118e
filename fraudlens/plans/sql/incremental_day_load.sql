-- Rows per day of the latest month after reloading it.
WITH last AS (SELECT max(CAST(date AS DATE)) AS d FROM transactions)
SELECT CAST(date AS DATE) AS txn_date, count(*) AS row_count
FROM transactions, last
WHERE CAST(date AS DATE) >= date_trunc('month', last.d) AND CAST(date AS DATE) <= last.d
GROUP BY txn_date
