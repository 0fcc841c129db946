-- Mean daily revenue on holidays against other days.
WITH sales AS (
    SELECT s.dateid, holiday, pricepaid, catgroup
    FROM ticket_sales s JOIN calendar_days USING (dateid) LEFT JOIN ticket_events USING (eventid)
        LEFT JOIN categories USING (catid)
    WHERE holiday IS NOT NULL
),
totals AS (
    SELECT
        catgroup AS category_group,
        (SELECT count(DISTINCT dateid) FROM sales WHERE holiday) AS holiday_days,
        (SELECT count(DISTINCT dateid) FROM sales WHERE NOT holiday) AS other_days,
        coalesce(sum(pricepaid) FILTER (holiday), 0)::DECIMAL(18, 2) AS holiday_revenue,
        coalesce(sum(pricepaid) FILTER (NOT holiday), 0)::DECIMAL(18, 2) AS other_revenue
    FROM sales GROUP BY 1
)
SELECT
    *,
    IF(holiday_days = 0, 0, holiday_revenue::DOUBLE / holiday_days) AS avg_holiday_revenue,
    IF(other_days = 0, 0, other_revenue::DOUBLE / other_days) AS avg_other_revenue,
    IF(avg_other_revenue = 0, 0, avg_holiday_revenue / avg_other_revenue) AS lift
FROM totals
