-- Daily transactions and net amount per merchant state, ids counted once.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id)
SELECT CAST(date AS DATE) AS day, merchant_state, count(*) AS txns, CAST(sum(CASE WHEN regexp_full_match(regexp_replace(amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END) AS DECIMAL(38,2)) AS net_amount
FROM d GROUP BY day, merchant_state
