-- The feed against the sales source, for February 2026.
WITH feed AS ${latest_landed_rows},
ids AS (SELECT sale_id FROM feed UNION SELECT salesid FROM ticket_sales WHERE strftime(saletime, '%Y-%m') = '2026-02')
SELECT
    sale_id,
    CASE WHEN feed_rows IS NULL THEN 'source_only' WHEN count(salesid) = 0 THEN 'feed_only'
         WHEN bool_or(qtysold IS NOT DISTINCT FROM qty_sold AND pricepaid IS NOT DISTINCT FROM price_paid
                      AND s.commission IS NOT DISTINCT FROM feed.commission) THEN 'match'
         ELSE 'differs' END AS status,
    coalesce(feed_rows, 0) AS feed_rows, count(salesid) AS source_rows,
    price_paid AS feed_price_paid, max(pricepaid) AS source_price_paid
FROM ids LEFT JOIN feed USING (sale_id) LEFT JOIN ticket_sales s ON salesid = sale_id
GROUP BY sale_id, feed.feed_rows, price_paid
