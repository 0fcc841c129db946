-- The landed rows, newest first.
SELECT
    row_number() OVER (ORDER BY dropped_at DESC, file_name, line_no) AS position,
    file_name, line_no, sale_id, price_paid, sale_at, dropped_at AS loaded_at
FROM ${landed_rows}
