-- Six daily runs in a row. Each step carries the whole table, marking the rows that it added.
WITH RECURSIVE
runs AS (SELECT n, TIMESTAMP '2026-02-28 06:00' + INTERVAL (n) DAYS AS run_at FROM range(1, 7) t(n)),
arrived AS (
    SELECT n, salesid, saletime, pricepaid - commission AS net FROM runs JOIN sale_changes ON arrived_at <= run_at
    QUALIFY row_number() OVER (PARTITION BY n, salesid ORDER BY change_no DESC) = 1
),
source AS (
    SELECT n, salesid, saletime, pricepaid - commission AS net
    FROM (FROM runs, ticket_sales) ANTI JOIN arrived USING (n, salesid)
    UNION ALL FROM arrived
),
fact AS (
    SELECT 0::BIGINT AS n, salesid, saletime, pricepaid - commission AS net, false AS added FROM ticket_sales
    UNION ALL (
        WITH bound AS (SELECT max(n) + 1 AS next, max(saletime) - INTERVAL 24 HOURS AS since FROM fact),
        selected AS (SELECT source.* FROM source JOIN bound ON n = next WHERE since IS NULL OR saletime > since)
        SELECT n + 1, salesid, saletime, net, false FROM fact
            WHERE n < 6 AND salesid NOT IN (SELECT salesid FROM selected)
        UNION ALL SELECT *, true FROM selected
    )
),
states AS (
    SELECT n, max(saletime) AS latest, count(*) AS held, count_if(added) AS added, sum(net) AS net FROM fact GROUP BY n
)
SELECT
    run_at, earlier.latest - INTERVAL 24 HOURS AS lower_bound, later.added::BIGINT AS rows_added,
    (earlier.held + later.added - later.held)::BIGINT AS rows_removed, later.held AS row_count,
    later.net::DECIMAL(18, 2) AS net_revenue
FROM runs JOIN states later USING (n) JOIN states earlier ON earlier.n = runs.n - 1
