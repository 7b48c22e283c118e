-- Segments with at least twice the fraud rate of every group that leaves one attribute out.
WITH l AS (
  SELECT m.description AS merchant_category, c.card_brand, c.card_type, t.merchant_state, hour(t.date) AS hour_of_day,
    coalesce(lower(trim(f.is_fraud)) = 'yes', false) AS fraud
  FROM transactions t JOIN fraud_labels f ON t.id = f.transaction_id
  LEFT JOIN cards c ON c.id = t.card_id LEFT JOIN mcc_codes m ON m.mcc_code = t.mcc
),
g AS (
  SELECT merchant_category AS a, card_brand AS b, card_type AS c, merchant_state AS d, hour_of_day AS e,
    grouping(merchant_category) AS fa, grouping(card_brand) AS fb, grouping(card_type) AS fc, grouping(merchant_state) AS fd,
    grouping(hour_of_day) AS fe, count(*) AS n, count(*) FILTER (WHERE fraud) AS k
  FROM l GROUP BY CUBE (merchant_category, card_brand, card_type, merchant_state, hour_of_day)
),
s AS (
  SELECT a, b, c, d, e, n, k FROM g
  WHERE (fa = 1 OR a IS NOT NULL) AND (fb = 1 OR b IS NOT NULL) AND (fc = 1 OR c IS NOT NULL)
    AND (fd = 1 OR d IS NOT NULL) AND (fe = 1 OR e IS NOT NULL)
),
w AS (
  SELECT *, 'a' AS gone FROM s WHERE a IS NOT NULL UNION ALL SELECT *, 'b' FROM s WHERE b IS NOT NULL
  UNION ALL SELECT *, 'c' FROM s WHERE c IS NOT NULL UNION ALL SELECT *, 'd' FROM s WHERE d IS NOT NULL
  UNION ALL SELECT *, 'e' FROM s WHERE e IS NOT NULL
),
j AS (
  SELECT w.a, w.b, w.c, w.d, w.e, w.n, w.k, bool_and(w.k * p.n >= 2 * p.k * w.n) AS hot
  FROM w JOIN s p ON p.a IS NOT DISTINCT FROM CASE WHEN gone <> 'a' THEN w.a END
    AND p.b IS NOT DISTINCT FROM CASE WHEN gone <> 'b' THEN w.b END
    AND p.c IS NOT DISTINCT FROM CASE WHEN gone <> 'c' THEN w.c END
    AND p.d IS NOT DISTINCT FROM CASE WHEN gone <> 'd' THEN w.d END
    AND p.e IS NOT DISTINCT FROM CASE WHEN gone <> 'e' THEN w.e END
  WHERE w.n >= 1000 AND w.k > 0 GROUP BY ALL
)
SELECT a AS merchant_category, b AS card_brand, c AS card_type, d AS merchant_state, e AS hour_of_day, n AS total_txns,
  k AS fraud_txns, CAST((2000000 * k + n) // (2 * n) AS DOUBLE) / 10000 AS fraud_rate_pct
FROM j WHERE hot
