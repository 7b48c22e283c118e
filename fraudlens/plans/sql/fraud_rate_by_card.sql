-- Rate per card brand and type; unknown cards dropped.
WITH l AS (
  SELECT c.card_brand, c.card_type, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
  JOIN cards c ON t.card_id = c.id
)
SELECT card_brand, card_type, count(*) AS total_txns,
       count(*) FILTER (WHERE flag) AS fraud_txns,
       CASE WHEN count(*) > 0 THEN CAST((2000000 * count(*) FILTER (WHERE flag) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 END AS fraud_rate_pct
FROM l GROUP BY card_brand, card_type
ORDER BY fraud_rate_pct DESC, card_brand ASC NULLS LAST, card_type ASC NULLS LAST
