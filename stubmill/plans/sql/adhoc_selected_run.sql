-- Run the enriched sales with their inputs, test them, then run the fact and its reader.
SELECT
    call_no, command, model, row_count,
    IF(command = 'test', (SELECT count(*) FROM ${intermediate_layer_build} c
        WHERE c.model = calls.model AND failures > 0), NULL)::INT
        AS failed_checks
FROM (
    SELECT 1, 'run', unnest(['stg_sales', 'stg_events', 'stg_categories', 'stg_venues', 'stg_dates',
        'int_sales_enriched'])
    UNION ALL SELECT 2, 'test', 'int_sales_enriched'
    UNION ALL SELECT 3, 'run', unnest(['fct_sales', 'mart_sales_by_category'])
) calls(call_no, command, model)
JOIN ${daily_run} USING (model)
