-- Non-null, readable and rejected money texts per column.
SELECT 'transactions' AS table_name, 'amount' AS column_name, count(amount) AS non_null, count(CASE WHEN regexp_full_match(regexp_replace(amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END) AS parsed, count(amount) - count(CASE WHEN regexp_full_match(regexp_replace(amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END) AS rejected FROM transactions
UNION ALL
SELECT 'cards' AS table_name, 'credit_limit' AS column_name, count(credit_limit) AS non_null, count(CASE WHEN regexp_full_match(regexp_replace(credit_limit, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(credit_limit, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END) AS parsed, count(credit_limit) - count(CASE WHEN regexp_full_match(regexp_replace(credit_limit, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(credit_limit, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END) AS rejected FROM cards
UNION ALL
SELECT 'users' AS table_name, 'per_capita_income' AS column_name, count(per_capita_income) AS non_null, count(CASE WHEN regexp_full_match(regexp_replace(per_capita_income, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(per_capita_income, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END) AS parsed, count(per_capita_income) - count(CASE WHEN regexp_full_match(regexp_replace(per_capita_income, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(per_capita_income, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END) AS rejected FROM users
UNION ALL
SELECT 'users' AS table_name, 'yearly_income' AS column_name, count(yearly_income) AS non_null, count(CASE WHEN regexp_full_match(regexp_replace(yearly_income, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(yearly_income, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END) AS parsed, count(yearly_income) - count(CASE WHEN regexp_full_match(regexp_replace(yearly_income, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(yearly_income, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END) AS rejected FROM users
UNION ALL
SELECT 'users' AS table_name, 'total_debt' AS column_name, count(total_debt) AS non_null, count(CASE WHEN regexp_full_match(regexp_replace(total_debt, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(total_debt, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END) AS parsed, count(total_debt) - count(CASE WHEN regexp_full_match(regexp_replace(total_debt, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(total_debt, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END) AS rejected FROM users
