SELECT
    transaction_id,
    'unknown_account' AS problem,
    account_id,
    NULL::VARCHAR AS transaction_value,
    NULL::VARCHAR AS account_value
FROM stored_transactions ANTI JOIN stored_accounts USING (account_id)
UNION ALL
SELECT transaction_id, 'bsb_differs', account_id, t.bsb, a.bsb
FROM stored_transactions t JOIN stored_accounts a USING (account_id)
WHERE t.bsb <> a.bsb
UNION ALL
SELECT transaction_id, 'account_number_differs', account_id, t.account_number, a.account_number
FROM stored_transactions t JOIN stored_accounts a USING (account_id)
WHERE t.account_number <> a.account_number
UNION ALL
SELECT transaction_id, 'before_open_date', account_id, transaction_date::DATE::VARCHAR, open_date::VARCHAR
FROM stored_transactions JOIN stored_accounts USING (account_id)
WHERE transaction_date < open_date
