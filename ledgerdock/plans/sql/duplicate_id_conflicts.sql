WITH differing AS (
    SELECT transaction_id, position, column_name
    FROM cells JOIN typed_transactions USING (record_no)
    WHERE entity = 'transactions'
    GROUP BY ALL
    HAVING count(DISTINCT [typed]) > 1
)
SELECT
    transaction_id,
    count(*) AS records,
    count(DISTINCT batch_date) AS batches,
    arg_min(record_no, arrival) AS first_record_no,
    count(DISTINCT (
        transaction_id, account_id, bsb, account_number, transaction_date, amount, transaction_type, merchant_name,
        merchant_category, merchant_state, description, balance_after, channel, status
    )) AS versions,
    (
        SELECT string_agg(column_name, ',' ORDER BY position) FROM differing d WHERE d.transaction_id = t.transaction_id
    ) AS differing_columns
FROM typed_transactions t
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
