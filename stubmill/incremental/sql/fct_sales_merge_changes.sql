-- What merging the whole change log does to each sale in it.
SELECT
    salesid AS sale_id,
    IF(salesid IN (SELECT salesid FROM ticket_sales), 'update', 'insert') AS action,
    (SELECT count(*) FROM ticket_sales s WHERE s.salesid = w.salesid) AS rows_replaced,
    (SELECT count(DISTINCT change_no) FROM sale_changes c WHERE c.salesid = w.salesid) AS versions,
    change_no, pricepaid AS price_paid, saletime AS sale_at, (pricepaid - commission)::DECIMAL(9, 2) AS net_revenue
FROM ${winning_changes} w
