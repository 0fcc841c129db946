-- The rows of each day against the same weekday of the four weeks before.
WITH counted AS (
    SELECT 'ticket_sales' AS source_name, saletime::DATE AS day, count(*) AS n FROM ticket_sales GROUP BY ALL
    UNION ALL SELECT 'listings', listtime::DATE, count(*) FROM listings GROUP BY ALL
),
days AS (
    SELECT source_name, min(day) AS first_day, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM counted GROUP BY 1
),
compared AS (
    SELECT
        d.source_name, d.day, coalesce(sum(n) FILTER (c.day = d.day), 0)::BIGINT AS row_count,
        IF(d.day - 28 >= first_day, coalesce(sum(n) FILTER (c.day < d.day), 0) / 4, NULL) AS expected_rows
    FROM days d LEFT JOIN counted c ON c.source_name = d.source_name AND d.day - c.day IN (0, 7, 14, 21, 28)
    GROUP BY d.source_name, d.day, first_day
)
SELECT
    *,
    CASE WHEN expected_rows IS NULL THEN 'unknown' WHEN row_count < expected_rows / 2 THEN 'low'
         WHEN row_count > expected_rows * 2 THEN 'high' ELSE 'normal' END AS status
FROM compared
