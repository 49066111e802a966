SELECT
    account_id,
    customer_id,
    account_type,
    credit_limit,
    CASE
        WHEN account_type = 'TRANSACTION' AND credit_limit IS NULL THEN 'limit_missing'
        WHEN account_type <> 'TRANSACTION' AND credit_limit IS NOT NULL THEN 'limit_not_allowed'
    END AS problem
FROM stored_accounts
WHERE problem IS NOT NULL
