-- Loaded files with the same text as an earlier one.
WITH traced AS (
    SELECT file_name, first(file_name) OVER alike AS original_name, first(dropped_at) OVER alike AS original_dropped_at
    FROM feed_files WHERE starts_with(file_name, 'sales-feed/')
    WINDOW alike AS (PARTITION BY body ORDER BY dropped_at, file_name)
)
SELECT file_name, dropped_at, original_name, original_dropped_at, rows_loaded AS rows_doubled
FROM traced JOIN ${sales_feed_file_audit} USING (file_name)
WHERE file_name <> original_name AND rows_loaded > 0
