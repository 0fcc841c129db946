-- What becomes of each dropped file.
WITH counted AS (
    SELECT file_name, count(*) AS lines, count_if(malformed) AS bad, min(line_no) FILTER (malformed) AS first_bad_line
    FROM ${feed_lines} GROUP BY 1
)
SELECT
    file_name, dropped_at,
    CASE WHEN NOT starts_with(file_name, 'sales-feed/') THEN 'ignored' WHEN bad > 0 THEN 'rejected'
        ELSE 'loaded' END AS status,
    IF(status = 'ignored', NULL, coalesce(lines, 0)) AS data_lines,
    IF(status = 'ignored', NULL, coalesce(bad, 0))::BIGINT AS bad_lines,
    first_bad_line,
    IF(status = 'loaded', data_lines, 0) AS rows_loaded
FROM feed_files LEFT JOIN counted USING (file_name)
