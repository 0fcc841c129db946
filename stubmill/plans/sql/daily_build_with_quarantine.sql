-- The gated build on the source rows that are sound.
WITH everything AS (FROM ${daily_run} WHERE namespace = 'staging'),
sound_users AS (FROM ticket_users WHERE email IS NOT NULL AND username IS NOT NULL),
sound_events AS (FROM ticket_events WHERE venueid IS NOT NULL AND catid IS NOT NULL),
sound_venues AS (FROM venues WHERE venuename IS NOT NULL),
sound_categories AS (FROM categories WHERE catgroup IN ('Sports', 'Shows', 'Concerts')),
sound_days AS (FROM calendar_days WHERE year IS NOT NULL),
sound_listings AS (
    FROM (FROM listings QUALIFY count(*) OVER (PARTITION BY listid) = 1)
        WHERE numtickets IS NOT NULL AND priceperticket IS NOT NULL
),
sound_sales AS (
    FROM (FROM ticket_sales QUALIFY count(*) OVER (PARTITION BY salesid) = 1)
    WHERE listid IS NOT NULL AND qtysold IS NOT NULL AND pricepaid > 0 AND commission < pricepaid
      AND eventid IN (SELECT eventid FROM sound_events)
      AND buyerid IN (SELECT userid FROM sound_users) AND sellerid IN (SELECT userid FROM sound_users)
),
ticket_users AS (FROM sound_users), ticket_events AS (FROM sound_events), venues AS (FROM sound_venues),
categories AS (FROM sound_categories), calendar_days AS (FROM sound_days), listings AS (FROM sound_listings),
ticket_sales AS (FROM sound_sales)
SELECT built.*, everything.row_count - built.row_count AS quarantined_rows
FROM ${daily_build} built LEFT JOIN everything USING (model)
