-- Tickets by whole weeks before the event.
SELECT
    *, sum(tickets) OVER (PARTITION BY category_id ORDER BY weeks_before DESC) / sum(tickets) OVER (PARTITION BY category_id)
        AS booked_share
FROM (
    SELECT
        category_id, category_name, ((epoch_us(event_start_at) - epoch_us(sale_at)) // 604800000000)::INT AS weeks_before,
        sum(quantity_sold)::BIGINT AS tickets, sum(price_paid)::DOUBLE / sum(quantity_sold) AS avg_ticket_price
    FROM ${int_sales_enriched}
    WHERE quantity_sold > 0 AND price_paid > 0 AND sale_at <= event_start_at
    GROUP BY ALL
)
