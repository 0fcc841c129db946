-- The verdicts on the dropped files, by day.
SELECT
    dropped_at::DATE AS drop_date,
    count(*) FILTER (status = 'loaded') AS files_loaded,
    count(*) FILTER (status = 'rejected') AS files_rejected,
    count(*) FILTER (status = 'ignored') AS files_ignored,
    sum(rows_loaded)::BIGINT AS rows_loaded,
    coalesce(sum(data_lines - bad_lines) FILTER (status = 'rejected'), 0)::BIGINT AS sound_rows_held_back,
    max(dropped_at) FILTER (rows_loaded > 0) AS last_load_at
FROM ${sales_feed_file_audit}
GROUP BY 1
