WITH marked AS (
    SELECT
        record_no,
        batch_date,
        transaction_id,
        transaction_date,
        greatest(
            TIMESTAMP '1970-01-01',
            (SELECT mark FROM stored_mark),
            (
                SELECT max(e.transaction_date) FROM valid_transactions e
                WHERE e.batch_date < t.batch_date AND e.transaction_date <= e.batch_date + INTERVAL 6 HOUR
            )
        ) AS mark
    FROM valid_transactions t
)
SELECT *, date_sub('second', transaction_date, mark) AS seconds_late FROM marked WHERE transaction_date <= mark
