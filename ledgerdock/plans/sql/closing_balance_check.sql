SELECT
    account_id,
    balance AS opening_balance,
    sum(if(transaction_type = 'CREDIT', amount, 0))::DECIMAL(22, 2) AS credit_total,
    sum(if(transaction_type = 'DEBIT', amount, 0))::DECIMAL(22, 2) AS debit_total,
    count(*) FILTER (transaction_type NOT IN ('CREDIT', 'DEBIT')) AS untyped_rows,
    (balance + credit_total - debit_total)::DECIMAL(22, 2) AS computed_closing,
    last(balance_after ORDER BY transaction_date, transaction_id) FILTER (balance_after IS NOT NULL) AS reported_closing,
    (reported_closing - computed_closing)::DECIMAL(22, 2) AS difference
FROM stored_accounts LEFT JOIN stored_transactions USING (account_id)
GROUP BY account_id, balance
