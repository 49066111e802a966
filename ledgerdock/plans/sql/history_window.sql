SELECT
    transaction_id,
    account_id,
    amount,
    transaction_date::DATE AS transaction_day,
    strftime(transaction_date, '%Y-%m-%d %H:%M:%S') AS date_text,
    date_sub('second', TIMESTAMP '2024-05-05', transaction_date) AS seconds_since_start
FROM stored_transactions
WHERE transaction_date BETWEEN TIMESTAMP '2024-05-05' AND TIMESTAMP '2024-11-01'
