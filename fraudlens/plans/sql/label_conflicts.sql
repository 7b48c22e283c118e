-- Ids whose labels disagree or are unreadable.
WITH c AS (
  SELECT transaction_id, count(*) AS label_rows,
         count(*) FILTER (WHERE lower(trim(is_fraud)) = 'yes') AS yes_rows,
         count(*) FILTER (WHERE lower(trim(is_fraud)) = 'no') AS no_rows
  FROM fraud_labels GROUP BY transaction_id
)
SELECT transaction_id, label_rows, yes_rows, no_rows, label_rows - yes_rows - no_rows AS other_rows
FROM c WHERE (yes_rows > 0 AND no_rows > 0) OR label_rows - yes_rows - no_rows > 0
