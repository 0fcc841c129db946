-- What each listing has sold.
SELECT
    *, IF(num_tickets = 0, 0, tickets_sold / num_tickets) AS sell_through,
    CASE WHEN tickets_sold <= 0 THEN 'unsold' WHEN num_tickets IS NULL THEN 'unknown'
         WHEN tickets_sold < num_tickets THEN 'open' WHEN tickets_sold = num_tickets THEN 'sold_out'
             ELSE 'oversold' END AS status
FROM (
    SELECT
        listid AS listing_id, num_tickets, listed_at, count(salesid) AS sales,
        coalesce(sum(qtysold), 0)::BIGINT AS tickets_sold,
        coalesce(sum(pricepaid), 0)::DECIMAL(18, 2) AS gross_revenue, min(saletime) AS first_sale_at
    FROM (SELECT listid, max(numtickets) AS num_tickets, min(listtime) AS listed_at FROM listings GROUP BY 1)
    LEFT JOIN ticket_sales USING (listid)
    GROUP BY ALL
)
