-- Changes by kind and whole days of delay.
WITH changes AS (
    SELECT
        IF(salesid IN (SELECT salesid FROM ticket_sales) OR change_no > min(change_no) OVER (PARTITION BY salesid),
           'correction', 'new') AS kind,
        IF(saletime > arrived_at, 0, (epoch_us(arrived_at) - epoch_us(saletime)) // 86400000000)::INT AS days_late,
        pricepaid
    FROM (SELECT DISTINCT * FROM sale_changes)
)
SELECT
    kind, days_late, count(*) AS changes, coalesce(sum(pricepaid), 0)::DECIMAL(18, 2) AS gross_revenue,
    IF(days_late IS NULL, NULL,
       sum(count(days_late)) OVER (PARTITION BY kind ORDER BY days_late) / sum(count(days_late)) OVER (PARTITION BY kind)
    ) AS covered_share
FROM changes GROUP BY kind, days_late
