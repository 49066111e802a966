SELECT
    transaction_id,
    account_id,
    lag(transaction_id) OVER in_order AS previous_id,
    balance_after,
    (lag(balance_after) OVER in_order + signed_amount)::DECIMAL(22, 2) AS expected_balance,
    (balance_after - expected_balance)::DECIMAL(22, 2) AS difference
FROM signed_transactions
WINDOW in_order AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)
QUALIFY difference <> 0
