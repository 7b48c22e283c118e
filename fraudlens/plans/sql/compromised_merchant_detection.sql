-- Merchants visited by 3+ cards in the 30 days before each card's first fraud.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
y AS (SELECT DISTINCT transaction_id FROM fraud_labels WHERE lower(trim(is_fraud)) = 'yes'),
ff AS (SELECT d.card_id, min(d.date) AS first_fraud FROM d JOIN y ON d.id = y.transaction_id GROUP BY d.card_id),
ex AS (
  SELECT d.merchant_id, count(DISTINCT d.card_id) AS exposed_cards
  FROM d JOIN ff ON d.card_id = ff.card_id
  WHERE d.date >= ff.first_fraud - INTERVAL 30 DAY AND d.date < ff.first_fraud
  GROUP BY d.merchant_id
),
vi AS (SELECT merchant_id, count(DISTINCT card_id) AS visiting_cards FROM d GROUP BY merchant_id)
SELECT ex.merchant_id, exposed_cards, visiting_cards, CASE WHEN visiting_cards > 0 THEN CAST((2000000 * exposed_cards + visiting_cards) // (2 * visiting_cards) AS DOUBLE) / 10000 END AS exposure_pct
FROM ex JOIN vi ON ex.merchant_id = vi.merchant_id WHERE exposed_cards >= 3
