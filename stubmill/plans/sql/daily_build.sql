-- A model is skipped if any model upstream of it fails a check.
WITH RECURSIVE inputs(model, input) AS (
    SELECT 'int_sales_enriched', unnest(['stg_sales', 'stg_events', 'stg_categories', 'stg_venues', 'stg_dates'])
    UNION ALL SELECT 'int_user_stats', unnest(['int_sales_enriched', 'stg_users', 'stg_listings'])
    UNION ALL SELECT unnest(['fct_sales', 'mart_top_events', 'mart_venue_performance']), 'int_sales_enriched'
    UNION ALL SELECT unnest(['dim_users', 'mart_user_segments']), 'int_user_stats'
    UNION ALL SELECT 'mart_sales_by_category', 'fct_sales'
),
upstream(model, input) AS (FROM inputs UNION SELECT u.model, i.input
    FROM upstream u JOIN inputs i ON i.model = u.input),
failing AS MATERIALIZED (FROM ${all_checks} WHERE failures > 0),
due AS (
    FROM failing
    WHERE check_name <> 'relationships' OR NOT EXISTS (FROM upstream u JOIN failing f ON f.model = u.input
        WHERE u.model = 'dim_users')
),
skipped AS (SELECT u.model FROM upstream u JOIN due ON due.model = u.input)
SELECT
    model,
    CASE WHEN model IN (FROM skipped) THEN 'skipped' WHEN model IN (SELECT model FROM due) THEN 'failed'
        ELSE 'passed' END AS status,
    IF(model IN (FROM skipped), NULL, row_count) AS row_count,
    IF(model IN (FROM skipped), NULL, (SELECT count(*) FROM due WHERE due.model = m.model))::INT AS failed_checks
FROM ${daily_run} m
