SELECT
    transaction_id,
    account_id,
    transaction_date,
    merchant_category,
    customer_id,
    account_type,
    branch_state,
    signed_amount,
    avg_amount AS expected_mean,
    list_contains(channels, channel) AS channel_allowed,
    list_contains(merchants, merchant_name) AS merchant_listed,
    merchant_state <> branch_state AS out_of_state
FROM signed_transactions
LEFT JOIN branch_codes USING (bsb)
LEFT JOIN stored_accounts USING (account_id)
LEFT JOIN category_profiles USING (merchant_category)
