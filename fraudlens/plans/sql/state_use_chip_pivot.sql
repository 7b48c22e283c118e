-- Per state, labelled and fraud counts by payment method.
WITH l AS (
  SELECT t.merchant_state, t.use_chip, CASE lower(trim(f.is_fraud)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
)
SELECT merchant_state,
  count(*) FILTER (WHERE use_chip = 'Swipe Transaction') AS swipe_txns,
  count(*) FILTER (WHERE use_chip = 'Swipe Transaction' AND flag) AS swipe_fraud,
  count(*) FILTER (WHERE use_chip = 'Chip Transaction') AS chip_txns,
  count(*) FILTER (WHERE use_chip = 'Chip Transaction' AND flag) AS chip_fraud,
  count(*) FILTER (WHERE use_chip = 'Online Transaction') AS online_txns,
  count(*) FILTER (WHERE use_chip = 'Online Transaction' AND flag) AS online_fraud
FROM l GROUP BY merchant_state
