SELECT
    transaction_id,
    account_id,
    amount,
    greatest(abs(amount), 0.50)::DECIMAL(12, 2) AS clamped_amount,
    (clamped_amount - amount)::DECIMAL(22, 2) AS adjustment,
    if(amount < 0, 'negative', 'below_floor') AS problem
FROM stored_transactions
WHERE clamped_amount <> amount
