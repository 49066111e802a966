WITH sent AS (
    SELECT * FROM valid_transactions QUALIFY arrival = min(arrival) OVER (PARTITION BY transaction_id)
),
held AS (
    SELECT transaction_id, transaction_date, amount FROM stored_transactions
    UNION ALL
    SELECT transaction_id, transaction_date, amount FROM inserted_transactions
)
SELECT
    sent.transaction_date::DATE AS day,
    count(*) AS source_rows,
    sum(sent.amount)::DECIMAL(22, 2) AS source_amount,
    count(*) FILTER (held.transaction_date = sent.transaction_date AND held.amount = sent.amount) AS matched_rows,
    count(*) FILTER (held.transaction_date <> sent.transaction_date OR held.amount <> sent.amount) AS differing_rows,
    count(*) FILTER (held.amount IS NULL) AS absent_rows,
    sum(if(held.amount IS NULL, sent.amount, 0))::DECIMAL(22, 2) AS absent_amount
FROM sent LEFT JOIN held USING (transaction_id)
GROUP BY day
