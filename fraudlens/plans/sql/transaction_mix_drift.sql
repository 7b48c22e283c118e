-- Half the summed differences between a month's shares and those of the twelve months before.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
a AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END AS amt FROM d),
b AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, use_chip, mcc, merchant_state, hour(date) AS h,
    CASE WHEN amt IS NULL THEN NULL WHEN amt < 0 THEN 'refund' WHEN amt < 10 THEN '0-10'
      WHEN amt < 50 THEN '10-50' WHEN amt < 100 THEN '50-100' WHEN amt < 500 THEN '100-500'
      WHEN amt < 1000 THEN '500-1000' ELSE '1000+' END AS band
  FROM a
),
v AS (
  SELECT month, 'use_chip' AS attribute, use_chip AS value FROM b
  UNION ALL SELECT month, 'mcc', CAST(mcc AS VARCHAR) FROM b
  UNION ALL SELECT month, 'merchant_state', merchant_state FROM b
  UNION ALL SELECT month, 'hour', CAST(h AS VARCHAR) FROM b
  UNION ALL SELECT month, 'amount_band', band FROM b
),
c AS (SELECT month, attribute, value, count(*) AS n FROM v GROUP BY ALL),
months AS (SELECT DISTINCT month FROM c),
y AS (
  SELECT m.month, c.attribute, c.value, sum(c.n) AS n
  FROM months m JOIN c ON c.month < m.month AND c.month >= m.month - INTERVAL 12 MONTHS GROUP BY ALL
),
ct AS (SELECT month, attribute, sum(n) AS total FROM c GROUP BY ALL),
yt AS (SELECT month, attribute, sum(n) AS total FROM y GROUP BY ALL),
s AS (
  SELECT c.month, c.attribute, c.value, c.n / ct.total AS own, 0.0::DOUBLE AS prior FROM c JOIN ct USING (month, attribute)
  UNION ALL SELECT y.month, y.attribute, y.value, 0.0, y.n / yt.total FROM y JOIN yt USING (month, attribute)
),
g AS (SELECT month, attribute, value, abs(sum(own) - sum(prior)) AS apart FROM s GROUP BY ALL),
r AS (SELECT month, attribute, sum(apart) / 2 AS distance FROM g GROUP BY ALL)
SELECT r.month, r.attribute, CAST(ct.total AS BIGINT) AS txns, CAST(yt.total AS BIGINT) AS prior_txns, r.distance
FROM r JOIN ct USING (month, attribute) JOIN yt USING (month, attribute)
