-- Standard score against the previous 30 charges of the card.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
a AS (SELECT id, card_id, date, CAST(CASE WHEN regexp_full_match(regexp_replace(amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END AS DOUBLE) AS amt FROM d),
s AS (
  SELECT id, card_id, amt,
    count(amt) OVER w AS prior_n, avg(amt) OVER w AS prior_mean, stddev_samp(amt) OVER w AS prior_std
  FROM a
  WINDOW w AS (PARTITION BY card_id ORDER BY date, id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT id, card_id, prior_n, prior_mean,
  CASE WHEN prior_n >= 2 THEN prior_std END AS prior_std,
  CASE WHEN prior_n >= 2 AND prior_std <> 0 AND amt IS NOT NULL THEN (amt - prior_mean) / prior_std END AS z_score
FROM s
