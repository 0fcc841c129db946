-- Hourly figures per category group over the distinct dated sales.
SELECT
    date_trunc('hour', saletime) AS hour_start, catgroup AS category_group, count(*) AS sales,
    coalesce(sum(qtysold), 0)::BIGINT AS tickets, coalesce(sum(pricepaid), 0)::DECIMAL(18, 2) AS gross_revenue,
    coalesce(sum(pricepaid - commission), 0)::DECIMAL(18, 2) AS net_revenue
FROM (SELECT DISTINCT * FROM ticket_sales WHERE saletime IS NOT NULL)
LEFT JOIN ticket_events USING (eventid) LEFT JOIN categories USING (catid)
GROUP BY ALL
