WITH unlisted AS (
    SELECT
        t.*,
        p.merchants,
        (SELECT min(merchant_category) FROM category_profiles o WHERE list_contains(o.merchants, t.merchant_name))
            AS listed_under
    FROM stored_transactions t LEFT JOIN category_profiles p USING (merchant_category)
    WHERE t.merchant_category IS NOT NULL
        AND merchant_name IS NOT NULL
        AND list_contains(p.merchants, merchant_name) IS NOT TRUE
)
SELECT
    merchant_category,
    merchant_name,
    CASE
        WHEN merchants IS NULL THEN 'unknown_category'
        WHEN listed_under IS NOT NULL THEN 'wrong_category'
        ELSE 'unknown_merchant'
    END AS problem,
    listed_under,
    count(*) AS transactions,
    min(transaction_date) AS first_seen,
    max(transaction_date) AS last_seen
FROM unlisted
GROUP BY ALL
