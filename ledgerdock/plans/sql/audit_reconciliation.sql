WITH facts AS (
    SELECT
        run_date AS day,
        run_id,
        run_id = max(run_id) OVER (PARTITION BY run_date, dag_id, started_at) AS is_run,
        rows_ingested
    FROM ingest_runs
    UNION ALL BY NAME
    SELECT loaded_at::DATE AS day, transaction_id FROM stored_transactions WHERE loaded_at IS NOT NULL
)
SELECT
    day,
    count(run_id) AS entries,
    count(*) FILTER (is_run) AS runs,
    coalesce(sum(rows_ingested) FILTER (is_run), 0)::BIGINT AS logged_rows,
    count(transaction_id) AS stored_rows,
    CASE
        WHEN entries = 0 THEN 'not_logged'
        WHEN logged_rows = stored_rows THEN 'match'
        WHEN logged_rows < stored_rows THEN 'under'
        ELSE 'over'
    END AS verdict,
    (day - lag(day) OVER (ORDER BY day) - 1)::INT AS days_skipped
FROM facts
GROUP BY day
