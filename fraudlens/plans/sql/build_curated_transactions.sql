-- The curated rows: the twelve columns plus the calendar day.
SELECT *, CAST(date AS DATE) AS txn_date FROM transactions
