SELECT
    merchant_category,
    channel,
    CASE
        WHEN merchant_category IS NULL OR channel IS NULL THEN 'unchecked'
        WHEN channels IS NULL THEN 'unknown_category'
        WHEN list_contains(channels, channel) THEN 'allowed'
        ELSE 'not_allowed'
    END AS verdict,
    count(*) AS transactions,
    count(DISTINCT account_id) AS accounts,
    sum(amount)::DECIMAL(22, 2) AS amount_total
FROM stored_transactions LEFT JOIN category_profiles USING (merchant_category)
GROUP BY ALL
