-- The sales that are kept out of the fact, each with its first reason.
SELECT
    salesid AS sale_id, buyerid AS buyer_id, s.eventid AS event_id, pricepaid AS price_paid, saletime AS sale_at,
    CASE
        WHEN listid IS NULL OR sellerid IS NULL OR buyerid IS NULL OR s.eventid IS NULL OR qtysold IS NULL
            OR pricepaid IS NULL OR commission IS NULL THEN 'missing_value'
        WHEN count(*) OVER (PARTITION BY salesid) > 1 THEN 'duplicate_id'
        WHEN e.eventid IS NULL THEN 'unknown_event'
        WHEN b.userid IS NULL OR v.userid IS NULL THEN 'unknown_user'
        WHEN pricepaid <= 0 OR commission >= pricepaid THEN 'bad_amount'
        WHEN catgroup NOT IN ('Sports', 'Shows', 'Concerts') THEN 'bad_category'
    END AS reason
FROM ticket_sales s
LEFT JOIN ticket_events e ON e.eventid = s.eventid
LEFT JOIN categories USING (catid)
LEFT JOIN ticket_users b ON b.userid = buyerid
LEFT JOIN ticket_users v ON v.userid = sellerid
QUALIFY reason IS NOT NULL
