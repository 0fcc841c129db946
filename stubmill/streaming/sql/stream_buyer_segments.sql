-- Each user's totals once every change has been applied, and their segment before any was.
WITH opening AS ${mart_user_segments}, changed AS ${changed_sales}, ticket_sales AS (FROM changed)
SELECT user_id, now.total_purchases, now.total_spent, now.buyer_segment, opening.buyer_segment AS opening_segment
FROM ${mart_user_segments} now JOIN opening USING (user_id)
