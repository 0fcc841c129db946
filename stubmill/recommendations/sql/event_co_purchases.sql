-- Each event's five nearest by overlap of audiences, by comparing all pairs.
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY eventid) AS size
    FROM (SELECT DISTINCT eventid, buyerid
        FROM ticket_sales JOIN ticket_events USING (eventid) JOIN ticket_users ON userid = buyerid)
),
pairs AS (
    SELECT a.eventid AS event_id, b.eventid AS other_event_id, count(*) AS shared_buyers,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.buyerid = b.buyerid AND a.eventid <> b.eventid
    GROUP BY a.eventid, b.eventid, a.size, b.size
)
SELECT
    event_id, (row_number() OVER (PARTITION BY event_id ORDER BY similarity DESC, other_event_id))::INT AS position,
    other_event_id, shared_buyers, similarity
FROM pairs QUALIFY position <= 5
