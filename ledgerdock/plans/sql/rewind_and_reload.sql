WITH
remaining AS (SELECT * FROM stored_transactions WHERE transaction_date < TIMESTAMP '2024-06-20'),
withdrawn AS (SELECT * EXCLUDE (loaded_at) FROM stored_transactions WHERE transaction_date >= TIMESTAMP '2024-06-20'),
reloaded AS (
    SELECT * EXCLUDE (record_no, batch_date, arrival) FROM valid_transactions
    WHERE transaction_date > (SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01') FROM remaining)
        AND transaction_id NOT IN (SELECT transaction_id FROM remaining)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date, record_no) = 1
),
unchanged AS (SELECT * FROM withdrawn INTERSECT SELECT * FROM reloaded)
SELECT
    coalesce(w.transaction_id, r.transaction_id) AS transaction_id,
    CASE
        WHEN w.transaction_id IS NULL THEN 'new'
        WHEN r.transaction_id IS NULL THEN 'dropped'
        WHEN w.transaction_id IN (SELECT transaction_id FROM unchanged) THEN 'unchanged'
        ELSE 'changed'
    END AS outcome,
    w.transaction_date AS old_date,
    w.amount AS old_amount,
    w.status AS old_status,
    r.transaction_date AS new_date,
    r.amount AS new_amount,
    r.status AS new_status
FROM withdrawn w FULL JOIN reloaded r ON w.transaction_id = r.transaction_id
