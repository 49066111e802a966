WITH stored_text AS (
    SELECT transaction_id AS id, COLUMNS(* EXCLUDE (transaction_id, loaded_at))::VARCHAR FROM stored_transactions
),
stored_cells AS (
    SELECT * FROM stored_text UNPIVOT INCLUDE NULLS (kept FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT
    c.record_no,
    c.column_name,
    t.transaction_id,
    if(kind = 'timestamp_ntz', split_part(kept, '.', 1), kept) AS stored_value,
    typed AS feed_value
FROM valid_transactions t
JOIN cells c ON c.record_no = t.record_no AND entity = 'transactions'
JOIN stored_cells s ON s.id = t.transaction_id AND s.column_name = c.column_name
WHERE kept IS DISTINCT FROM typed
