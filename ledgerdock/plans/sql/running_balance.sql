SELECT
    transaction_id,
    account_id,
    transaction_date,
    signed_amount,
    (sum(coalesce(signed_amount, 0)) OVER so_far)::DECIMAL(22, 2) AS net_movement,
    (balance + net_movement)::DECIMAL(22, 2) AS running_balance
FROM signed_transactions LEFT JOIN stored_accounts USING (account_id)
WINDOW so_far AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)
