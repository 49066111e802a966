SELECT
    transaction_id,
    lag(transaction_id) OVER purchases AS previous_id,
    account_id,
    merchant_name,
    amount,
    transaction_date,
    date_sub('second', lag(transaction_date) OVER purchases, transaction_date) AS gap_seconds
FROM stored_transactions
WHERE merchant_name IS NOT NULL
WINDOW purchases AS (
    PARTITION BY account_id, merchant_name, amount, transaction_type ORDER BY transaction_date, transaction_id
)
QUALIFY transaction_date <= lag(transaction_date) OVER purchases + INTERVAL 60 SECOND
