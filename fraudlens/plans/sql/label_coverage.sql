-- Label coverage over distinct ids.
WITH t AS (SELECT DISTINCT id FROM transactions),
l AS (SELECT DISTINCT transaction_id AS id FROM fraud_labels),
c AS (
  SELECT (SELECT count(*) FROM t) AS total_txns,
         (SELECT count(*) FROM t JOIN l USING (id)) AS labelled_txns,
         (SELECT count(*) FROM l WHERE id NOT IN (SELECT id FROM t)) AS orphan_labels
)
SELECT total_txns, labelled_txns, total_txns - labelled_txns AS unlabelled_txns, orphan_labels,
       CASE WHEN total_txns > 0 THEN CAST((2000000 * labelled_txns + total_txns) // (2 * total_txns) AS DOUBLE) / 10000 END AS coverage_pct
FROM c
