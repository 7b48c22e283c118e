-- Per card span, active days, net amount and fraud-labelled charges.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
y AS (SELECT DISTINCT transaction_id FROM fraud_labels WHERE lower(trim(is_fraud)) = 'yes'),
a AS (SELECT d.*, CASE WHEN regexp_full_match(regexp_replace(amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END AS amt, y.transaction_id IS NOT NULL AS is_yes
      FROM d LEFT JOIN y ON d.id = y.transaction_id)
SELECT card_id, count(*) AS txns, min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT CAST(date AS DATE)) AS active_days,
  CAST(sum(amt) AS DECIMAL(38,2)) AS net_amount,
  count(*) FILTER (WHERE is_yes) AS fraud_txns
FROM a GROUP BY card_id
