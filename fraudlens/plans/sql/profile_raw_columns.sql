-- Rows, nulls, distinct values and text lengths of every raw column.
SELECT 'transactions' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'date' AS column_name, count(*) AS row_count, count(*) - count(date) AS null_count, count(DISTINCT date) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'client_id' AS column_name, count(*) AS row_count, count(*) - count(client_id) AS null_count, count(DISTINCT client_id) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'card_id' AS column_name, count(*) AS row_count, count(*) - count(card_id) AS null_count, count(DISTINCT card_id) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) - count(amount) AS null_count, count(DISTINCT amount) AS distinct_count, CAST(min(length(amount)) AS BIGINT) AS min_length, CAST(max(length(amount)) AS BIGINT) AS max_length FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'use_chip' AS column_name, count(*) AS row_count, count(*) - count(use_chip) AS null_count, count(DISTINCT use_chip) AS distinct_count, CAST(min(length(use_chip)) AS BIGINT) AS min_length, CAST(max(length(use_chip)) AS BIGINT) AS max_length FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'merchant_id' AS column_name, count(*) AS row_count, count(*) - count(merchant_id) AS null_count, count(DISTINCT merchant_id) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'merchant_city' AS column_name, count(*) AS row_count, count(*) - count(merchant_city) AS null_count, count(DISTINCT merchant_city) AS distinct_count, CAST(min(length(merchant_city)) AS BIGINT) AS min_length, CAST(max(length(merchant_city)) AS BIGINT) AS max_length FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'merchant_state' AS column_name, count(*) AS row_count, count(*) - count(merchant_state) AS null_count, count(DISTINCT merchant_state) AS distinct_count, CAST(min(length(merchant_state)) AS BIGINT) AS min_length, CAST(max(length(merchant_state)) AS BIGINT) AS max_length FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'zip' AS column_name, count(*) AS row_count, count(*) - count(zip) AS null_count, count(DISTINCT zip) AS distinct_count, CAST(min(length(zip)) AS BIGINT) AS min_length, CAST(max(length(zip)) AS BIGINT) AS max_length FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'mcc' AS column_name, count(*) AS row_count, count(*) - count(mcc) AS null_count, count(DISTINCT mcc) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'errors' AS column_name, count(*) AS row_count, count(*) - count(errors) AS null_count, count(DISTINCT errors) AS distinct_count, CAST(min(length(errors)) AS BIGINT) AS min_length, CAST(max(length(errors)) AS BIGINT) AS max_length FROM transactions
UNION ALL
SELECT 'fraud_labels' AS table_name, 'transaction_id' AS column_name, count(*) AS row_count, count(*) - count(transaction_id) AS null_count, count(DISTINCT transaction_id) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM fraud_labels
UNION ALL
SELECT 'fraud_labels' AS table_name, 'is_fraud' AS column_name, count(*) AS row_count, count(*) - count(is_fraud) AS null_count, count(DISTINCT is_fraud) AS distinct_count, CAST(min(length(is_fraud)) AS BIGINT) AS min_length, CAST(max(length(is_fraud)) AS BIGINT) AS max_length FROM fraud_labels
UNION ALL
SELECT 'label_updates' AS table_name, 'update_id' AS column_name, count(*) AS row_count, count(*) - count(update_id) AS null_count, count(DISTINCT update_id) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM label_updates
UNION ALL
SELECT 'label_updates' AS table_name, 'received_at' AS column_name, count(*) AS row_count, count(*) - count(received_at) AS null_count, count(DISTINCT received_at) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM label_updates
UNION ALL
SELECT 'label_updates' AS table_name, 'payload' AS column_name, count(*) AS row_count, count(*) - count(payload) AS null_count, count(DISTINCT payload) AS distinct_count, CAST(min(length(payload)) AS BIGINT) AS min_length, CAST(max(length(payload)) AS BIGINT) AS max_length FROM label_updates
UNION ALL
SELECT 'cards' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM cards
UNION ALL
SELECT 'cards' AS table_name, 'client_id' AS column_name, count(*) AS row_count, count(*) - count(client_id) AS null_count, count(DISTINCT client_id) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM cards
UNION ALL
SELECT 'cards' AS table_name, 'card_brand' AS column_name, count(*) AS row_count, count(*) - count(card_brand) AS null_count, count(DISTINCT card_brand) AS distinct_count, CAST(min(length(card_brand)) AS BIGINT) AS min_length, CAST(max(length(card_brand)) AS BIGINT) AS max_length FROM cards
UNION ALL
SELECT 'cards' AS table_name, 'card_type' AS column_name, count(*) AS row_count, count(*) - count(card_type) AS null_count, count(DISTINCT card_type) AS distinct_count, CAST(min(length(card_type)) AS BIGINT) AS min_length, CAST(max(length(card_type)) AS BIGINT) AS max_length FROM cards
UNION ALL
SELECT 'cards' AS table_name, 'card_number' AS column_name, count(*) AS row_count, count(*) - count(card_number) AS null_count, count(DISTINCT card_number) AS distinct_count, CAST(min(length(card_number)) AS BIGINT) AS min_length, CAST(max(length(card_number)) AS BIGINT) AS max_length FROM cards
UNION ALL
SELECT 'cards' AS table_name, 'expires' AS column_name, count(*) AS row_count, count(*) - count(expires) AS null_count, count(DISTINCT expires) AS distinct_count, CAST(min(length(expires)) AS BIGINT) AS min_length, CAST(max(length(expires)) AS BIGINT) AS max_length FROM cards
UNION ALL
SELECT 'cards' AS table_name, 'has_chip' AS column_name, count(*) AS row_count, count(*) - count(has_chip) AS null_count, count(DISTINCT has_chip) AS distinct_count, CAST(min(length(has_chip)) AS BIGINT) AS min_length, CAST(max(length(has_chip)) AS BIGINT) AS max_length FROM cards
UNION ALL
SELECT 'cards' AS table_name, 'num_cards_issued' AS column_name, count(*) AS row_count, count(*) - count(num_cards_issued) AS null_count, count(DISTINCT num_cards_issued) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM cards
UNION ALL
SELECT 'cards' AS table_name, 'credit_limit' AS column_name, count(*) AS row_count, count(*) - count(credit_limit) AS null_count, count(DISTINCT credit_limit) AS distinct_count, CAST(min(length(credit_limit)) AS BIGINT) AS min_length, CAST(max(length(credit_limit)) AS BIGINT) AS max_length FROM cards
UNION ALL
SELECT 'cards' AS table_name, 'acct_open_date' AS column_name, count(*) AS row_count, count(*) - count(acct_open_date) AS null_count, count(DISTINCT acct_open_date) AS distinct_count, CAST(min(length(acct_open_date)) AS BIGINT) AS min_length, CAST(max(length(acct_open_date)) AS BIGINT) AS max_length FROM cards
UNION ALL
SELECT 'cards' AS table_name, 'year_pin_last_changed' AS column_name, count(*) AS row_count, count(*) - count(year_pin_last_changed) AS null_count, count(DISTINCT year_pin_last_changed) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM cards
UNION ALL
SELECT 'cards' AS table_name, 'card_on_dark_web' AS column_name, count(*) AS row_count, count(*) - count(card_on_dark_web) AS null_count, count(DISTINCT card_on_dark_web) AS distinct_count, CAST(min(length(card_on_dark_web)) AS BIGINT) AS min_length, CAST(max(length(card_on_dark_web)) AS BIGINT) AS max_length FROM cards
UNION ALL
SELECT 'users' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM users
UNION ALL
SELECT 'users' AS table_name, 'current_age' AS column_name, count(*) AS row_count, count(*) - count(current_age) AS null_count, count(DISTINCT current_age) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM users
UNION ALL
SELECT 'users' AS table_name, 'retirement_age' AS column_name, count(*) AS row_count, count(*) - count(retirement_age) AS null_count, count(DISTINCT retirement_age) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM users
UNION ALL
SELECT 'users' AS table_name, 'birth_year' AS column_name, count(*) AS row_count, count(*) - count(birth_year) AS null_count, count(DISTINCT birth_year) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM users
UNION ALL
SELECT 'users' AS table_name, 'birth_month' AS column_name, count(*) AS row_count, count(*) - count(birth_month) AS null_count, count(DISTINCT birth_month) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM users
UNION ALL
SELECT 'users' AS table_name, 'gender' AS column_name, count(*) AS row_count, count(*) - count(gender) AS null_count, count(DISTINCT gender) AS distinct_count, CAST(min(length(gender)) AS BIGINT) AS min_length, CAST(max(length(gender)) AS BIGINT) AS max_length FROM users
UNION ALL
SELECT 'users' AS table_name, 'address' AS column_name, count(*) AS row_count, count(*) - count(address) AS null_count, count(DISTINCT address) AS distinct_count, CAST(min(length(address)) AS BIGINT) AS min_length, CAST(max(length(address)) AS BIGINT) AS max_length FROM users
UNION ALL
SELECT 'users' AS table_name, 'latitude' AS column_name, count(*) AS row_count, count(*) - count(latitude) AS null_count, count(DISTINCT latitude) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM users
UNION ALL
SELECT 'users' AS table_name, 'longitude' AS column_name, count(*) AS row_count, count(*) - count(longitude) AS null_count, count(DISTINCT longitude) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM users
UNION ALL
SELECT 'users' AS table_name, 'per_capita_income' AS column_name, count(*) AS row_count, count(*) - count(per_capita_income) AS null_count, count(DISTINCT per_capita_income) AS distinct_count, CAST(min(length(per_capita_income)) AS BIGINT) AS min_length, CAST(max(length(per_capita_income)) AS BIGINT) AS max_length FROM users
UNION ALL
SELECT 'users' AS table_name, 'yearly_income' AS column_name, count(*) AS row_count, count(*) - count(yearly_income) AS null_count, count(DISTINCT yearly_income) AS distinct_count, CAST(min(length(yearly_income)) AS BIGINT) AS min_length, CAST(max(length(yearly_income)) AS BIGINT) AS max_length FROM users
UNION ALL
SELECT 'users' AS table_name, 'total_debt' AS column_name, count(*) AS row_count, count(*) - count(total_debt) AS null_count, count(DISTINCT total_debt) AS distinct_count, CAST(min(length(total_debt)) AS BIGINT) AS min_length, CAST(max(length(total_debt)) AS BIGINT) AS max_length FROM users
UNION ALL
SELECT 'users' AS table_name, 'credit_score' AS column_name, count(*) AS row_count, count(*) - count(credit_score) AS null_count, count(DISTINCT credit_score) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM users
UNION ALL
SELECT 'users' AS table_name, 'num_credit_cards' AS column_name, count(*) AS row_count, count(*) - count(num_credit_cards) AS null_count, count(DISTINCT num_credit_cards) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM users
UNION ALL
SELECT 'mcc_codes' AS table_name, 'mcc_code' AS column_name, count(*) AS row_count, count(*) - count(mcc_code) AS null_count, count(DISTINCT mcc_code) AS distinct_count, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length FROM mcc_codes
UNION ALL
SELECT 'mcc_codes' AS table_name, 'description' AS column_name, count(*) AS row_count, count(*) - count(description) AS null_count, count(DISTINCT description) AS distinct_count, CAST(min(length(description)) AS BIGINT) AS min_length, CAST(max(length(description)) AS BIGINT) AS max_length FROM mcc_codes
