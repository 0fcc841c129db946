-- The source rows that lack a required value.
SELECT 'stg_sales' AS model, 'listing_id' AS column_name, salesid AS row_key FROM ticket_sales WHERE listid IS NULL
UNION ALL SELECT 'stg_sales', 'seller_id', salesid FROM ticket_sales WHERE sellerid IS NULL
UNION ALL SELECT 'stg_sales', 'buyer_id', salesid FROM ticket_sales WHERE buyerid IS NULL
UNION ALL SELECT 'stg_sales', 'event_id', salesid FROM ticket_sales WHERE eventid IS NULL
UNION ALL SELECT 'stg_sales', 'price_paid', salesid FROM ticket_sales WHERE pricepaid IS NULL
UNION ALL SELECT 'stg_sales', 'quantity_sold', salesid FROM ticket_sales WHERE qtysold IS NULL
UNION ALL SELECT 'stg_listings', 'num_tickets', listid FROM listings WHERE numtickets IS NULL
UNION ALL SELECT 'stg_listings', 'price_per_ticket', listid FROM listings WHERE priceperticket IS NULL
UNION ALL SELECT 'stg_users', 'email', userid FROM ticket_users WHERE email IS NULL
UNION ALL SELECT 'stg_events', 'venue_id', eventid FROM ticket_events WHERE venueid IS NULL
UNION ALL SELECT 'stg_events', 'category_id', eventid FROM ticket_events WHERE catid IS NULL
UNION ALL SELECT 'stg_venues', 'venue_name', venueid FROM venues WHERE venuename IS NULL
UNION ALL SELECT 'stg_categories', 'category_group', catid FROM categories WHERE catgroup IS NULL
UNION ALL SELECT 'stg_dates', 'year', dateid FROM calendar_days WHERE year IS NULL
