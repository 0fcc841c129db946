-- Each resale with its parent and origin.
WITH RECURSIVE sales AS (
    SELECT *, IF(pricepaid > 0 AND qtysold > 0, pricepaid::DOUBLE / qtysold, NULL) AS unit_price
    FROM (FROM (SELECT DISTINCT * FROM ticket_sales) QUALIFY count(*) OVER (PARTITION BY salesid) = 1)
    WHERE eventid IS NOT NULL AND sellerid IS NOT NULL AND buyerid IS NOT NULL AND saletime IS NOT NULL
),
parents AS (
    SELECT s.salesid, p.salesid AS parent
    FROM sales s JOIN sales p ON p.eventid = s.eventid AND p.buyerid = s.sellerid AND p.saletime < s.saletime
    QUALIFY row_number() OVER (PARTITION BY s.salesid ORDER BY p.saletime DESC, p.salesid DESC) = 1
),
chains AS (
    SELECT salesid, parent, parent AS origin, 1 AS depth FROM parents WHERE parent NOT IN (SELECT salesid FROM parents)
    UNION ALL SELECT p.salesid, p.parent, origin, depth + 1 FROM chains c JOIN parents p ON p.parent = c.salesid
)
SELECT
    salesid AS sale_id, s.eventid AS event_id, parent AS parent_sale_id, origin AS origin_sale_id, depth,
    s.unit_price / (SELECT unit_price FROM sales o WHERE o.salesid = origin) AS markup
FROM chains JOIN sales s USING (salesid)
