SELECT
    transaction_id,
    if(regexp_full_match(t.account_number, '[0-9]{1,9}'), lpad(t.account_number, 10, '0'), t.account_number)
        AS account_number,
    nullif(COLUMNS(['merchant_name', 'merchant_category', 'merchant_state', 'description', 'channel', 'status']), 'NaN'),
    concat_ws(
        ',',
        if(regexp_full_match(t.account_number, '[0-9]{1,9}'), 'account_number', NULL),
        if(t.merchant_name = 'NaN', 'merchant_name', NULL),
        if(t.merchant_category = 'NaN', 'merchant_category', NULL),
        if(t.merchant_state = 'NaN', 'merchant_state', NULL),
        if(t.description = 'NaN', 'description', NULL),
        if(t.channel = 'NaN', 'channel', NULL),
        if(t.status = 'NaN', 'status', NULL)
    ) AS changed_columns
FROM stored_transactions t
WHERE changed_columns <> ''
