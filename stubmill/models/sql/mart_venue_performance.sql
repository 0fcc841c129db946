-- Figures per venue; its seats count once per sale row.
SELECT
    venue_id, venue_name, venue_city, venue_state, venue_seats,
    count(DISTINCT event_id) AS total_events,
    count(DISTINCT sale_id) AS total_sales,
    sum(quantity_sold)::BIGINT AS total_tickets_sold,
    sum(net_revenue)::DECIMAL(18, 2) AS total_net_revenue,
    avg(net_revenue) AS avg_sale_revenue,
    IF(venue_seats = 0, 0, total_tickets_sold / (venue_seats * count(*))) AS avg_seat_fill_rate
FROM ${int_sales_enriched}
WHERE venue_id IS NOT NULL
GROUP BY venue_id, venue_name, venue_city, venue_state, venue_seats
