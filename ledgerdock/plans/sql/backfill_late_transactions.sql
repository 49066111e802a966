SELECT
    * EXCLUDE (record_no, batch_date, arrival),
    TIMESTAMP '2024-11-01 06:00:00' AS loaded_at,
    date_sub('second', transaction_date, (SELECT mark FROM stored_mark)) AS seconds_behind
FROM valid_transactions ANTI JOIN stored_transactions USING (transaction_id)
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY arrival = min(arrival) OVER same_id AND max(transaction_date) OVER same_id <= (SELECT mark FROM stored_mark)
