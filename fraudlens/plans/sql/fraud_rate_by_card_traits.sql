-- Rate per chip presence, dark-web exposure and card type.
WITH l AS (
  SELECT c.has_chip, c.card_on_dark_web, c.card_type, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
  JOIN cards c ON t.card_id = c.id
)
SELECT has_chip, card_on_dark_web, card_type, count(*) AS total_txns,
       count(*) FILTER (WHERE flag) AS fraud_txns,
       CASE WHEN count(*) > 0 THEN CAST((2000000 * count(*) FILTER (WHERE flag) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 END AS fraud_rate_pct
FROM l GROUP BY has_chip, card_on_dark_web, card_type
ORDER BY has_chip NULLS LAST, card_on_dark_web NULLS LAST, card_type NULLS LAST
