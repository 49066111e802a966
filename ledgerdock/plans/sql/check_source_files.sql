SELECT
    entity,
    count(content) > 0 AS found,
    count(content) AS files,
    count(*) FILTER (content = '') AS empty_files,
    coalesce(sum(strlen(content)), 0)::BIGINT AS total_bytes,
    ((total_bytes + 50000) // 100000 * 0.1)::DECIMAL(18, 1) AS size_mb
FROM (VALUES ('transactions'), ('accounts')) expected(entity) LEFT JOIN landed_files USING (entity)
GROUP BY entity
