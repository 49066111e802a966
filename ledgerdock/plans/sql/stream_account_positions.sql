SELECT
    account_id,
    count(*) AS transactions,
    sum(CASE transaction_type WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount ELSE 0 END)::DECIMAL(22, 2)
        AS net_movement,
    last(transaction_id ORDER BY transaction_date, transaction_id) AS last_id,
    max(transaction_date) AS last_date,
    last(balance_after ORDER BY transaction_date, transaction_id) AS last_balance
FROM (SELECT * FROM valid_transactions QUALIFY arrival = min(arrival) OVER (PARTITION BY transaction_id))
GROUP BY account_id
