-- Rows and control total of every model.
SELECT namespace, model, row_count, control_total::DECIMAL(18, 2) AS control_total
FROM (
    SELECT 'staging', 'stg_sales', count(*), NULL FROM ticket_sales
    UNION ALL SELECT 'staging', 'stg_listings', count(*), NULL FROM listings
    UNION ALL SELECT 'staging', 'stg_users', count(*), NULL FROM ticket_users
    UNION ALL SELECT 'staging', 'stg_events', count(*), NULL FROM ticket_events
    UNION ALL SELECT 'staging', 'stg_venues', count(*), NULL FROM venues
    UNION ALL SELECT 'staging', 'stg_categories', count(*), NULL FROM categories
    UNION ALL SELECT 'staging', 'stg_dates', count(*), NULL FROM calendar_days
    UNION ALL SELECT 'intermediate', 'int_sales_enriched', count(*), sum(net_revenue) FROM ${int_sales_enriched}
    UNION ALL SELECT 'intermediate', 'int_user_stats', count(*), sum(total_spent) FROM ${int_user_stats}
    UNION ALL SELECT 'marts', 'fct_sales', count(*), sum(net_revenue) FROM ${fct_sales}
    UNION ALL SELECT 'marts', 'dim_users', count(*), sum(total_spent) FROM ${dim_users}
    UNION ALL SELECT 'marts', 'mart_sales_by_category', count(*), sum(net_revenue) FROM ${mart_sales_by_category}
    UNION ALL SELECT 'marts', 'mart_top_events', count(*), sum(net_revenue) FROM ${mart_top_events}
    UNION ALL SELECT 'marts', 'mart_venue_performance', count(*), sum(total_net_revenue) FROM ${mart_venue_performance}
    UNION ALL SELECT 'marts', 'mart_user_segments', count(*), sum(total_spent) FROM ${mart_user_segments}
) t(namespace, model, row_count, control_total)
