-- The age of the two growing sources on three mornings.
SELECT
    source_name, checked_at, latest_at, (epoch_us(checked_at) - epoch_us(latest_at)) // 1000000 AS age_seconds,
    CASE WHEN latest_at IS NULL OR checked_at > latest_at + INTERVAL 48 HOURS THEN 'error'
         WHEN checked_at > latest_at + INTERVAL 25 HOURS THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT 'ticket_sales' AS source_name, max(saletime) AS latest_at FROM ticket_sales
    UNION ALL SELECT 'listings', max(listtime) FROM listings
), generate_series(TIMESTAMP '2026-03-01 06:00', TIMESTAMP '2026-03-03 06:00', INTERVAL 1 DAY) t(checked_at)
