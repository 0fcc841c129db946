-- The checks of the staged views.
SELECT *, IF(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('stg_sales', 'unique', 'sale_id',
        (SELECT count(*) FROM (SELECT salesid FROM ticket_sales GROUP BY 1 HAVING count(salesid) > 1))),
    ('stg_sales', 'not_null', 'sale_id', (SELECT count(*) FROM ticket_sales WHERE salesid IS NULL)),
    ('stg_sales', 'not_null', 'listing_id', (SELECT count(*) FROM ticket_sales WHERE listid IS NULL)),
    ('stg_sales', 'not_null', 'seller_id', (SELECT count(*) FROM ticket_sales WHERE sellerid IS NULL)),
    ('stg_sales', 'not_null', 'buyer_id', (SELECT count(*) FROM ticket_sales WHERE buyerid IS NULL)),
    ('stg_sales', 'not_null', 'event_id', (SELECT count(*) FROM ticket_sales WHERE eventid IS NULL)),
    ('stg_sales', 'not_null', 'price_paid', (SELECT count(*) FROM ticket_sales WHERE pricepaid IS NULL)),
    ('stg_sales', 'not_null', 'quantity_sold', (SELECT count(*) FROM ticket_sales WHERE qtysold IS NULL)),
    ('stg_listings', 'unique', 'listing_id',
        (SELECT count(*) FROM (SELECT listid FROM listings GROUP BY 1 HAVING count(listid) > 1))),
    ('stg_listings', 'not_null', 'listing_id', (SELECT count(*) FROM listings WHERE listid IS NULL)),
    ('stg_listings', 'not_null', 'num_tickets', (SELECT count(*) FROM listings WHERE numtickets IS NULL)),
    ('stg_listings', 'not_null', 'price_per_ticket', (SELECT count(*) FROM listings WHERE priceperticket IS NULL)),
    ('stg_users', 'unique', 'user_id',
        (SELECT count(*) FROM (SELECT userid FROM ticket_users GROUP BY 1 HAVING count(userid) > 1))),
    ('stg_users', 'not_null', 'user_id', (SELECT count(*) FROM ticket_users WHERE userid IS NULL)),
    ('stg_users', 'not_null', 'email', (SELECT count(*) FROM ticket_users WHERE email IS NULL)),
    ('stg_events', 'unique', 'event_id',
        (SELECT count(*) FROM (SELECT eventid FROM ticket_events GROUP BY 1 HAVING count(eventid) > 1))),
    ('stg_events', 'not_null', 'event_id', (SELECT count(*) FROM ticket_events WHERE eventid IS NULL)),
    ('stg_events', 'not_null', 'venue_id', (SELECT count(*) FROM ticket_events WHERE venueid IS NULL)),
    ('stg_events', 'not_null', 'category_id', (SELECT count(*) FROM ticket_events WHERE catid IS NULL)),
    ('stg_venues', 'unique', 'venue_id',
        (SELECT count(*) FROM (SELECT venueid FROM venues GROUP BY 1 HAVING count(venueid) > 1))),
    ('stg_venues', 'not_null', 'venue_id', (SELECT count(*) FROM venues WHERE venueid IS NULL)),
    ('stg_venues', 'not_null', 'venue_name', (SELECT count(*) FROM venues WHERE venuename IS NULL)),
    ('stg_categories', 'unique', 'category_id',
        (SELECT count(*) FROM (SELECT catid FROM categories GROUP BY 1 HAVING count(catid) > 1))),
    ('stg_categories', 'not_null', 'category_id', (SELECT count(*) FROM categories WHERE catid IS NULL)),
    ('stg_categories', 'not_null', 'category_group', (SELECT count(*) FROM categories WHERE catgroup IS NULL)),
    ('stg_categories', 'accepted_values', 'category_group', (SELECT count(DISTINCT catgroup) FROM categories
        WHERE catgroup NOT IN ('Sports', 'Shows', 'Concerts'))),
    ('stg_dates', 'unique', 'date_id',
        (SELECT count(*) FROM (SELECT dateid FROM calendar_days GROUP BY 1 HAVING count(dateid) > 1))),
    ('stg_dates', 'not_null', 'date_id', (SELECT count(*) FROM calendar_days WHERE dateid IS NULL)),
    ('stg_dates', 'not_null', 'year', (SELECT count(*) FROM calendar_days WHERE year IS NULL))
) t(model, check_name, column_name, failures)
