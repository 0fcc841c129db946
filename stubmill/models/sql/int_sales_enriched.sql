-- Every sale with its event, category, venue and booking day.
SELECT
    s.salesid AS sale_id, s.listid AS listing_id, s.sellerid AS seller_id, s.buyerid AS buyer_id,
    s.qtysold AS quantity_sold, s.pricepaid AS price_paid, s.commission,
    CAST(s.pricepaid - s.commission AS DECIMAL(9, 2)) AS net_revenue,
    IF(s.pricepaid = 0, 0, s.commission::DOUBLE / s.pricepaid::DOUBLE) AS commission_rate,
    s.saletime AS sale_at,
    e.eventid AS event_id, e.eventname AS event_name, e.starttime AS event_start_at,
    c.catid AS category_id, c.catname AS category_name, c.catgroup AS category_group,
    v.venueid AS venue_id, v.venuename AS venue_name, v.venuecity AS venue_city,
    v.venuestate AS venue_state, v.venueseats AS venue_seats,
    d.caldate AS sale_date, d.day AS sale_day, d.week AS sale_week, d.month AS sale_month,
    d.qtr AS sale_quarter, d.year AS sale_year, d.holiday AS is_holiday
FROM ticket_sales s
LEFT JOIN calendar_days d USING (dateid)
LEFT JOIN ticket_events e USING (eventid)
LEFT JOIN venues v USING (venueid)
LEFT JOIN categories c USING (catid)
