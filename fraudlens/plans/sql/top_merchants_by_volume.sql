-- The 100 busiest merchants with net amount and rank.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
m AS (SELECT merchant_id, count(*) AS txns, CAST(sum(CASE WHEN regexp_full_match(regexp_replace(amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END) AS DECIMAL(38,2)) AS net_amount FROM d GROUP BY merchant_id)
SELECT merchant_id, txns, net_amount, CAST(row_number() OVER (ORDER BY txns DESC, merchant_id ASC) AS BIGINT) AS rank_no
FROM m ORDER BY rank_no LIMIT 100
