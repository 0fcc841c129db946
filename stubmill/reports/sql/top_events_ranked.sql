-- Each year's ten events with the highest net revenue.
SELECT
    sale_year, (row_number() OVER (PARTITION BY sale_year ORDER BY net_revenue DESC, event_id))::INT AS revenue_rank,
    event_id, event_name, net_revenue, total_tickets_sold, revenue_per_ticket
FROM ${mart_top_events}
WHERE event_id IS NOT NULL AND sale_year IS NOT NULL AND net_revenue IS NOT NULL
QUALIFY revenue_rank <= 10
