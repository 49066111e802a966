WITH checked AS (
    SELECT
        date_trunc('month', transaction_date)::DATE AS month,
        branch_state,
        account_id NOT IN (SELECT account_id FROM stored_accounts) AS bad_account,
        merchant_category IS NOT NULL AND transaction_type <> if(merchant_category = 'Salary', 'CREDIT', 'DEBIT')
            AS bad_type,
        list_contains(channels, channel) IS FALSE AS bad_channel,
        list_contains(merchants, merchant_name) IS FALSE AS bad_merchant,
        (coalesce(description, '') = merchant_name || ' - ' || channel) IS FALSE AS bad_description,
        amount < 0.50 AS bad_amount
    FROM stored_transactions
    LEFT JOIN branch_codes USING (bsb)
    LEFT JOIN category_profiles USING (merchant_category)
)
SELECT
    month,
    branch_state,
    count(*) AS transactions,
    count(*) FILTER (bad_account) AS unknown_account,
    count(*) FILTER (bad_type) AS wrong_type,
    count(*) FILTER (bad_channel) AS wrong_channel,
    count(*) FILTER (bad_merchant) AS wrong_merchant,
    count(*) FILTER (bad_description) AS wrong_description,
    count(*) FILTER (bad_amount) AS below_floor,
    count(*) FILTER (NOT (bad_account OR bad_type OR bad_channel OR bad_merchant OR bad_description OR bad_amount))
        AS clean_rows,
    clean_rows / transactions AS clean_share
FROM checked
GROUP BY month, branch_state
