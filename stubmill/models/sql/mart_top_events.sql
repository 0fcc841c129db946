-- Figures per event and sale year.
SELECT *, IF(total_tickets_sold = 0, 0, net_revenue::DOUBLE / total_tickets_sold) AS revenue_per_ticket
FROM (
    SELECT
        event_id, event_name, category_name, category_group, venue_name, venue_city, sale_year,
        count(DISTINCT sale_id) AS total_sales,
        sum(quantity_sold)::BIGINT AS total_tickets_sold,
        sum(price_paid)::DECIMAL(18, 2) AS gross_revenue,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        avg(price_paid) AS avg_sale_price
    FROM ${int_sales_enriched}
    GROUP BY ALL
)
