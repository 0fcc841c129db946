-- The latest landed line of each sale.
SELECT *, count(*) OVER (PARTITION BY sale_id) AS feed_rows FROM ${landed_rows} WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY dropped_at DESC, file_name DESC, line_no DESC) = 1
