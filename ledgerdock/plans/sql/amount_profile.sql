SELECT
    merchant_category,
    count(*) AS transactions,
    avg(amount) AS mean_amount,
    stddev_samp(amount) AS stddev_amount,
    min(amount) AS min_amount,
    max(amount) AS max_amount,
    count(*) FILTER (amount < 0.50) AS below_floor,
    avg_amount AS expected_mean,
    std_dev AS expected_stddev
FROM stored_transactions LEFT JOIN category_profiles USING (merchant_category)
GROUP BY ALL
