-- Ids with more than one row and whether all rows agree.
SELECT id, count(*) AS copies,
       count(DISTINCT (id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city,
                       merchant_state, zip, mcc, errors)) = 1 AS identical
FROM transactions GROUP BY id HAVING count(*) > 1
