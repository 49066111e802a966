WITH marked AS (SELECT *, (SELECT mark FROM stored_mark) AS mark FROM typed_transactions)
SELECT
    t.record_no,
    t.transaction_id,
    mark,
    CASE
        WHEN reasons IS NOT NULL THEN 'rejected'
        WHEN t.transaction_date <= mark THEN 'below_mark'
        WHEN t.transaction_id IN (SELECT transaction_id FROM stored_transactions) THEN 'known_id'
        WHEN t.record_no <> winner.record_no THEN 'repeated'
        ELSE 'inserted'
    END AS outcome,
    if(reasons IS NULL AND t.transaction_date > mark, nullif(winner.record_no, t.record_no), NULL) AS winner_record_no
FROM marked t LEFT JOIN inserted_transactions winner USING (transaction_id)
