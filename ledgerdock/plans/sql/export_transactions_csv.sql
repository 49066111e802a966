WITH numbered AS (
    SELECT
        row_number() OVER (ORDER BY t.transaction_date, transaction_id) AS position,
        * EXCLUDE (loaded_at) REPLACE (strftime(transaction_date, '%Y-%m-%d %H:%M:%S') AS transaction_date)
    FROM stored_transactions t
)
SELECT position, nullif(COLUMNS(* EXCLUDE (position))::VARCHAR, '') FROM numbered
