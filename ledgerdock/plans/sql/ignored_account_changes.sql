WITH kept_cells AS (
    SELECT * FROM (SELECT COLUMNS(* EXCLUDE (balance, loaded_at))::VARCHAR FROM kept_accounts)
    UNPIVOT INCLUDE NULLS (kept_value FOR column_name IN (COLUMNS(* EXCLUDE (account_id))))
)
SELECT account_id, column_name, kept_value, typed AS feed_value, record_no
FROM kept_cells
JOIN last_accounts USING (account_id)
JOIN cells USING (record_no, column_name)
WHERE entity = 'accounts' AND kept_value IS DISTINCT FROM typed
