-- An unbounded range read returns every transaction row.
SELECT * FROM transactions
