-- Each event's occupancy and its rank at the venue.
SELECT
    *, IF(venue_seats = 0, 0, tickets_sold / venue_seats) AS seat_fill_rate,
    IF(venue_id IS NULL, NULL, rank() OVER (PARTITION BY venue_id ORDER BY tickets_sold DESC))::INT AS venue_rank
FROM (
    SELECT
        eventid AS event_id, eventname AS event_name, v.venueid AS venue_id, venueseats AS venue_seats,
        coalesce(sum(qtysold), 0)::BIGINT AS tickets_sold
    FROM ticket_events LEFT JOIN venues v USING (venueid) LEFT JOIN ticket_sales USING (eventid)
    GROUP BY ALL
)
