-- One typed row per transaction with label, card, category and holder.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
lab AS (
  SELECT transaction_id,
    CASE WHEN bool_or(lower(trim(is_fraud)) = 'yes') THEN true WHEN bool_or(lower(trim(is_fraud)) = 'no') THEN false END AS is_fraud
  FROM fraud_labels GROUP BY transaction_id
)
SELECT d.id, d.date, d.client_id, d.card_id, d.merchant_id, d.mcc, d.merchant_state, d.use_chip,
  CASE WHEN regexp_full_match(regexp_replace(d.amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(d.amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END AS amount, lab.is_fraud, c.card_brand, c.card_type,
  m.description AS merchant_category, u.current_age, u.gender
FROM d LEFT JOIN lab ON d.id = lab.transaction_id
LEFT JOIN cards c ON d.card_id = c.id
LEFT JOIN mcc_codes m ON d.mcc = m.mcc_code
LEFT JOIN users u ON d.client_id = u.id
