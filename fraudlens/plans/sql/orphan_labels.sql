-- Labelled ids matching no transaction.
SELECT transaction_id, count(*) AS label_rows
FROM fraud_labels WHERE transaction_id NOT IN (SELECT id FROM transactions)
GROUP BY transaction_id
