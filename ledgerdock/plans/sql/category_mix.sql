SELECT
    merchant_category,
    count(transaction_id) AS transactions,
    transactions / nullif(sum(transactions) OVER (), 0) AS share,
    frequency AS expected_share,
    share / nullif(frequency, 0) AS ratio
FROM stored_transactions FULL JOIN category_profiles USING (merchant_category)
GROUP BY merchant_category, frequency
