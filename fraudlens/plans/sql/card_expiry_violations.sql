-- Charges after the expiry month or before the account opened.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
c AS (
  SELECT id AS cid,
    CASE WHEN regexp_full_match(trim(expires), '(0?[1-9]|1[0-2])/[0-9]{4}')
         THEN CAST(try_strptime('01/' || trim(expires), '%d/%m/%Y') + INTERVAL 1 MONTH AS TIMESTAMP) END AS expired_from,
    CASE WHEN regexp_full_match(trim(acct_open_date), '(0?[1-9]|1[0-2])/[0-9]{4}')
         THEN CAST(try_strptime('01/' || trim(acct_open_date), '%d/%m/%Y') AS TIMESTAMP) END AS open_from
  FROM cards
)
SELECT id, card_id, date, 'expired' AS reason FROM d JOIN c ON d.card_id = c.cid WHERE date >= expired_from
UNION ALL
SELECT id, card_id, date, 'before_open' FROM d JOIN c ON d.card_id = c.cid WHERE date < open_from
