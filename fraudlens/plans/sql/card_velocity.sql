-- Card activity in the 24 hours up to each charge.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
a AS (SELECT id, card_id, date, CASE WHEN regexp_full_match(regexp_replace(amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END AS amt FROM d)
SELECT id, card_id, date,
  count(*) OVER w AS txns_24h,
  CAST(sum(amt) OVER w AS DECIMAL(38,2)) AS amount_24h
FROM a
WINDOW w AS (PARTITION BY card_id ORDER BY date RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
