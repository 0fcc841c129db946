-- Sales that no row of their listing bears out.
SELECT * FROM (
    SELECT
        salesid AS sale_id, s.listid AS listing_id, count(l.listid) = 0 AS unknown_listing,
        NOT unknown_listing AND s.sellerid IS NOT NULL
            AND bool_or(l.sellerid = s.sellerid) IS NOT TRUE AS seller_differs,
        NOT unknown_listing AND s.eventid IS NOT NULL AND bool_or(l.eventid = s.eventid) IS NOT TRUE AS event_differs,
        NOT unknown_listing AND saletime IS NOT NULL
            AND bool_or(listtime <= saletime) IS NOT TRUE AS sold_before_listed,
        NOT unknown_listing AND qtysold IS NOT NULL AND pricepaid IS NOT NULL
            AND bool_or(priceperticket * qtysold = pricepaid) IS NOT TRUE AS price_differs
    FROM (SELECT row_number() OVER () AS row_no, * FROM ticket_sales WHERE listid IS NOT NULL) s
    LEFT JOIN listings l ON l.listid = s.listid
    GROUP BY row_no, salesid, s.listid, s.sellerid, s.eventid, saletime, qtysold, pricepaid
)
WHERE unknown_listing OR seller_differs OR event_differs OR sold_before_listed OR price_differs
