-- Months in which a merchant's most frequent code differs from that of its previous active month.
WITH d AS (SELECT DISTINCT ON (id) * FROM transactions ORDER BY id),
c AS (SELECT merchant_id, CAST(date_trunc('month', date) AS DATE) AS month, mcc, count(*) AS n FROM d GROUP BY ALL),
u AS (SELECT DISTINCT ON (merchant_id, month) merchant_id, month, mcc FROM c ORDER BY merchant_id, month, n DESC, mcc),
p AS (SELECT merchant_id, month, lag(mcc) OVER (PARTITION BY merchant_id ORDER BY month) AS previous_mcc, mcc FROM u)
SELECT merchant_id, month, previous_mcc, mcc FROM p WHERE previous_mcc <> mcc
