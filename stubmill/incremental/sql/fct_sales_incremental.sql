-- The fact after one incremental run.
WITH stored AS ${sales_after_incremental_run}, ticket_sales AS (FROM stored)
SELECT sale_id, buyer_id, quantity_sold, price_paid, net_revenue, sale_at, category_name FROM ${int_sales_enriched}
