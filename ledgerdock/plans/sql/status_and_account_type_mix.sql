WITH weights(column_name, value, weight) AS (
    VALUES
        ('status', 'SETTLED', 0.97),
        ('status', 'PENDING', 0.02),
        ('status', 'DECLINED', 0.01),
        ('account_type', 'SAVINGS', 0.4),
        ('account_type', 'TRANSACTION', 0.5),
        ('account_type', 'OFFSET', 0.1)
),
observed(column_name, value, id) AS (
    SELECT 'status', status, transaction_id FROM stored_transactions
    UNION ALL
    SELECT 'account_type', account_type, account_id FROM stored_accounts
)
SELECT
    column_name,
    value,
    count(id) AS row_count,
    row_count / nullif(sum(row_count) OVER (PARTITION BY column_name), 0) AS share,
    weight::DOUBLE AS expected_share,
    share / expected_share AS ratio
FROM observed FULL JOIN weights USING (column_name, value)
GROUP BY column_name, value, weight
