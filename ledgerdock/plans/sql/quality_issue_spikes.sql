WITH
batches AS (SELECT batch_date, count(*) AS total_rows FROM transaction_feed GROUP BY batch_date),
logged_lines AS (
    SELECT run_id, line, TRY_CAST(regexp_extract(line, '[0-9]+') AS BIGINT) AS logged
    FROM (SELECT run_id, unnest(string_split(quality_issues, chr(10))) AS line FROM ingest_runs)
),
recent_runs AS (
    SELECT batch_date, run_id FROM batches JOIN ingest_runs ON run_date < batch_date
    QUALIFY row_number() OVER (PARTITION BY batch_date ORDER BY run_date DESC, run_id DESC) <= 30
),
recent_counts AS (
    SELECT
        x.batch_date,
        r.rule,
        (
            SELECT coalesce(max(l.logged), 0) FROM logged_lines l
            WHERE l.run_id = x.run_id AND l.line = format(r.issue_line, l.logged)
        ) AS logged
    FROM recent_runs x, rules r
    WHERE r.issue_line IS NOT NULL
),
figures AS (
    SELECT
        b.batch_date,
        r.rule,
        (
            SELECT count(*) FROM rule_violations v
            WHERE v.scope = 'batch' AND v.batch_date = b.batch_date AND v.rule = r.rule
        ) AS violations,
        b.total_rows,
        (
            SELECT round(coalesce(quantile_cont(c.logged::DOUBLE, 0.9), 0), 2) FROM recent_counts c
            WHERE c.batch_date = b.batch_date AND c.rule = r.rule
        ) AS usual_high
    FROM batches b, rules r
    WHERE r.issue_line IS NOT NULL
)
SELECT *, violations > usual_high AS is_spike FROM figures
