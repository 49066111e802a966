WITH checked AS (
    SELECT
        batch_date,
        regexp_matches(reasons, '(transaction_id|account_id|transaction_date|amount|transaction_type):missing') IS TRUE
            AS has_null,
        transaction_id IS NOT NULL AND arrival > min(arrival) OVER (PARTITION BY transaction_id) AS is_duplicate,
        (amount < 0) IS TRUE AS is_negative,
        (transaction_type IN ('DEBIT', 'CREDIT')) IS NOT TRUE AS is_untyped,
        (transaction_date > batch_date + INTERVAL 6 HOUR) IS TRUE AS is_future
    FROM typed_transactions
)
SELECT
    batch_date,
    count(*) AS total_rows,
    count(*) FILTER (has_null) AS null_rows,
    count(*) FILTER (is_duplicate) AS duplicate_rows,
    count(*) FILTER (is_negative) AS negative_rows,
    count(*) FILTER (is_untyped) AS invalid_type_rows,
    count(*) FILTER (is_future) AS future_rows,
    count(*) FILTER (NOT (has_null OR is_duplicate OR is_negative OR is_untyped OR is_future)) AS clean_rows
FROM checked
GROUP BY batch_date
