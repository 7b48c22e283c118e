-- Runs of 5+ online charges on a card, each within 10 minutes of the previous online charge.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
o AS (
  SELECT id, card_id, date,
    CASE WHEN regexp_full_match(regexp_replace(amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END AS amt,
    lag(date) OVER (PARTITION BY card_id ORDER BY date, id) AS prev_date
  FROM d WHERE use_chip = 'Online Transaction'
),
s AS (
  SELECT *, sum(CASE WHEN prev_date IS NULL OR date_diff('second', prev_date, date) > 600 THEN 1 ELSE 0 END)
            OVER (PARTITION BY card_id ORDER BY date, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM o
),
y AS (SELECT DISTINCT transaction_id FROM fraud_labels WHERE lower(trim(is_fraud)) = 'yes')
SELECT card_id, arg_min(id, (date, id)) AS start_id, min(date) AS burst_start, max(date) AS burst_end,
       count(*) AS charges, CAST(sum(amt) AS DECIMAL(38,2)) AS total_amount, max(amt) AS max_amount,
       count(y.transaction_id) AS fraud_labelled
FROM s LEFT JOIN y ON s.id = y.transaction_id
GROUP BY card_id, run HAVING count(*) >= 5
