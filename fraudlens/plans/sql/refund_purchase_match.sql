-- Each refund with the latest purchase at or before it on the same card and merchant.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
a AS (SELECT id, card_id, merchant_id, date, CASE WHEN regexp_full_match(regexp_replace(amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END AS amt FROM d),
r AS (SELECT * FROM a WHERE amt < 0),
p AS (SELECT * FROM a WHERE amt > 0),
m AS (
  SELECT r.id AS refund_id, r.card_id, r.merchant_id, r.amt AS refund_amount,
         p.id AS purchase_id, p.amt AS purchase_amount,
         CAST(trunc(date_diff('second', p.date, r.date) / 86400.0) AS BIGINT) AS days_between,
         row_number() OVER (PARTITION BY r.id ORDER BY p.date DESC NULLS LAST, p.id DESC NULLS LAST) AS rn
  FROM r LEFT JOIN p ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND p.date <= r.date
)
SELECT refund_id, card_id, merchant_id, refund_amount, purchase_id, purchase_amount, days_between
FROM m WHERE rn = 1
