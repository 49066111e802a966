SELECT
    transaction_date::DATE AS day,
    channel,
    count(*) AS records,
    sum(if(transaction_type = 'DEBIT', amount, 0))::DECIMAL(22, 2) AS debit_total,
    sum(if(transaction_type = 'CREDIT', amount, 0))::DECIMAL(22, 2) AS credit_total,
    count(*) FILTER (transaction_type NOT IN ('DEBIT', 'CREDIT')) AS other_records
FROM valid_transactions
GROUP BY day, channel
