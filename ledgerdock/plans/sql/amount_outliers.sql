SELECT
    transaction_id,
    account_id,
    merchant_category,
    amount,
    avg_amount AS expected_mean,
    (amount - avg_amount)::DOUBLE / std_dev::DOUBLE AS deviations
FROM stored_transactions JOIN category_profiles USING (merchant_category)
WHERE std_dev > 0 AND abs(amount - avg_amount) > 4 * std_dev
