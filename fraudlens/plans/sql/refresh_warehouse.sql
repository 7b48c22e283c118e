-- Rows written per table by a full refresh.
SELECT 'transactions' AS table_name, count(*) AS row_count FROM transactions
UNION ALL SELECT 'cards', count(*) FROM cards
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'mcc_codes', count(*) FROM mcc_codes
UNION ALL SELECT 'fraud_labels', count(*) FROM fraud_labels
UNION ALL SELECT 'transactions_curated', count(*) FROM transactions
