-- Rate per years since the PIN was last changed.
WITH l AS (
  SELECT CAST(year(t.date) - c.year_pin_last_changed AS BIGINT) AS pin_age_years, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
  JOIN cards c ON t.card_id = c.id
)
SELECT pin_age_years, count(*) AS total_txns,
       count(*) FILTER (WHERE flag) AS fraud_txns,
       CASE WHEN count(*) > 0 THEN CAST((2000000 * count(*) FILTER (WHERE flag) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 END AS fraud_rate_pct
FROM l GROUP BY pin_age_years ORDER BY pin_age_years NULLS LAST
