-- Weekly figures per category.
SELECT
    sale_year, sale_week, category_group, category_name,
    count(DISTINCT sale_id) AS total_sales,
    sum(quantity_sold)::BIGINT AS total_tickets_sold,
    sum(price_paid)::DECIMAL(18, 2) AS gross_revenue,
    sum(commission)::DECIMAL(18, 2) AS total_commission,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
    avg(price_paid) AS avg_sale_value
FROM ${int_sales_enriched}
GROUP BY ALL
