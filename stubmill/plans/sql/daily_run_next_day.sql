-- The eight tables on two days. The fact and its summary hold only what an incremental run takes in.
WITH first_day AS ${daily_run}, changed AS ${changed_sales}, taken_in AS ${sales_after_incremental_run},
second_day AS (
    (WITH ticket_sales AS (FROM changed) FROM ${daily_run} WHERE model NOT IN ('fct_sales', 'mart_sales_by_category'))
    UNION ALL
    (WITH ticket_sales AS (FROM taken_in) FROM ${daily_run} WHERE model IN ('fct_sales', 'mart_sales_by_category'))
)
SELECT model, a.row_count AS rows_before, b.row_count AS rows_after, a.control_total AS total_before,
    b.control_total AS total_after
FROM first_day a JOIN second_day b USING (model)
WHERE a.namespace <> 'staging'
