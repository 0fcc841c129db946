-- The fact once every change has been applied.
SELECT
    salesid AS sale_id, buyerid AS buyer_id, pricepaid AS price_paid, saletime AS sale_at,
    (pricepaid - commission)::DECIMAL(9, 2) AS net_revenue, catname AS category_name, change_no
FROM ${changed_sales} LEFT JOIN ticket_events USING (eventid) LEFT JOIN categories USING (catid)
