WITH days AS (
    SELECT
        loaded_at::DATE AS load_day,
        count(*) AS transactions,
        min(transaction_date) AS oldest_date,
        max(transaction_date) AS newest_date,
        list_sort(list(date_sub('second', transaction_date, loaded_at))) AS delays
    FROM stored_transactions
    WHERE loaded_at IS NOT NULL
    GROUP BY load_day
)
SELECT
    * EXCLUDE (delays),
    max(newest_date) OVER (ORDER BY load_day) AS mark_after,
    delays[ceil(0.5 * transactions)::BIGINT] AS median_delay,
    delays[ceil(0.95 * transactions)::BIGINT] AS p95_delay,
    delays[-1] AS max_delay
FROM days
