SELECT
    transaction_id,
    account_id,
    merchant_category,
    transaction_type,
    if(merchant_category = 'Salary', 'CREDIT', 'DEBIT') AS expected_type,
    amount
FROM stored_transactions
WHERE merchant_category IS NOT NULL AND transaction_type <> expected_type
