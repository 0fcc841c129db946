-- Each user's five unbought upcoming events with the most buyers among their peers.
WITH users AS (SELECT user_id, [buyer_segment, seller_segment, interest_segment] AS peers FROM ${mart_user_segments}),
bought AS (
    SELECT DISTINCT buyerid AS user_id, eventid AS event_id
    FROM ticket_sales JOIN ticket_events USING (eventid) WHERE starttime >= TIMESTAMP '2026-03-01'
),
popular AS (SELECT peers, event_id, count(*) AS peer_buyers FROM bought JOIN users USING (user_id) GROUP BY ALL)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY peer_buyers DESC, event_id))::INT AS position,
    event_id, peer_buyers
FROM users JOIN popular USING (peers) ANTI JOIN bought USING (user_id, event_id)
QUALIFY position <= 5
