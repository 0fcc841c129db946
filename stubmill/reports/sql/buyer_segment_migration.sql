-- Users by their buyer segment at the start and the end of each month.
WITH spend AS (
    SELECT userid, month, sum(pricepaid) FILTER (saletime < month) AS total_spent
    FROM ticket_users LEFT JOIN ticket_sales ON buyerid = userid,
        generate_series(DATE '2025-01-01', DATE '2026-03-01', INTERVAL 1 MONTH) t(month)
    GROUP BY ALL
),
segments AS (SELECT userid, month, ${buyer_segment} AS segment FROM spend)
SELECT a.month::DATE AS sale_month, a.segment AS from_segment, b.segment AS to_segment, count(*) AS users
FROM segments a JOIN segments b ON a.userid = b.userid AND b.month = a.month + INTERVAL 1 MONTH
GROUP BY ALL
