SELECT
    account_id,
    count(customer_id) > 0 AS known,
    count(transaction_id) AS transactions,
    count(DISTINCT transaction_date::DATE) AS active_days,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date,
    (SELECT count(*) FROM stored_transactions) // (SELECT nullif(count(*), 0) FROM stored_accounts) AS mean_per_account
FROM stored_accounts FULL JOIN stored_transactions USING (account_id)
GROUP BY account_id
