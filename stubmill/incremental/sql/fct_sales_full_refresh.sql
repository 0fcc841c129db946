-- The fact rebuilt from the changed source.
WITH stored AS ${changed_sales}, ticket_sales AS (FROM stored)
SELECT sale_id, buyer_id, quantity_sold, price_paid, net_revenue, sale_at, category_name FROM ${int_sales_enriched}
