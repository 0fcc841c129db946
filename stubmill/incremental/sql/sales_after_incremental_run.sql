-- The source rows that the fact holds after one incremental run.
WITH bound AS (SELECT max(saletime) - INTERVAL 24 HOURS AS since FROM ticket_sales),
selected AS (SELECT s.* FROM ${changed_sales} s, bound WHERE since IS NULL OR saletime > since)
SELECT * FROM ticket_sales WHERE salesid NOT IN (SELECT salesid FROM selected)
UNION ALL BY NAME
SELECT * FROM selected
