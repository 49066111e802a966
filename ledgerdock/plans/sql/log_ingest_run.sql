WITH lines AS (
    SELECT rule_no, format(issue_line, count(*)) AS line
    FROM rule_violations
    WHERE scope = 'feed'
    GROUP BY rule_no, issue_line
),
entry AS (
    SELECT
        (SELECT coalesce(max(run_id), 0) + 1 FROM ingest_runs) AS run_id,
        'daily_ingest' AS dag_id,
        DATE '2024-11-01' AS run_date,
        0 AS rows_ingested,
        0 AS rows_rejected,
        if(count(line) = 0, 'SUCCESS', 'SUCCESS_WITH_WARNINGS') AS status,
        TIMESTAMP '2024-11-01 06:00:00' AS started_at,
        TIMESTAMP '2024-11-01 06:05:00' AS completed_at,
        string_agg(line, chr(10) ORDER BY rule_no) AS quality_issues
    FROM lines
)
SELECT * FROM ingest_runs
UNION ALL
SELECT * FROM entry ANTI JOIN ingest_runs USING (dag_id, run_date, started_at)
