-- Per holder totals, active period and distinct cards and merchants.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
a AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END AS amt FROM d)
SELECT client_id, count(*) AS txns,
  CAST(coalesce(sum(amt) FILTER (WHERE amt > 0), 0) AS DECIMAL(38,2)) AS purchases,
  CAST(coalesce(sum(amt) FILTER (WHERE amt < 0), 0) AS DECIMAL(38,2)) AS refunds,
  min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT card_id) AS cards, count(DISTINCT merchant_id) AS merchants
FROM a GROUP BY client_id
