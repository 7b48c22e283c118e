-- Typed transactions; rows with unreadable amount text are left out.
SELECT id, date, client_id, card_id, CASE WHEN regexp_full_match(regexp_replace(amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(amount, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END AS amount, use_chip, merchant_id, merchant_city, merchant_state,
  CASE WHEN zip IS NULL THEN NULL
       WHEN length(regexp_replace(zip, '\.0$', '')) < 5 THEN lpad(regexp_replace(zip, '\.0$', ''), 5, '0')
       ELSE regexp_replace(zip, '\.0$', '') END AS zip,
  mcc,
  coalesce(list_filter(list_transform(string_split(errors, ','), lambda x: trim(x)), lambda x: x <> ''), []) AS errors
FROM transactions
WHERE amount IS NULL OR regexp_full_match(regexp_replace(amount, '[$,\s]', '', 'g'), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})')
