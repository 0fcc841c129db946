-- Failing changes per hour of arrival.
SELECT
    date_trunc('hour', arrived_at) AS hour_start, count(*) AS changes, count(*) FILTER (missing) AS missing_values,
    count(*) FILTER (bad) AS bad_amounts, count(*) FILTER (stranger) AS unknown_users,
    count(*) FILTER (missing OR bad OR stranger) AS failed, IF(failed = 0, 'pass', 'fail') AS status
FROM (
    SELECT DISTINCT
        change_no, arrived_at,
        listid IS NULL OR sellerid IS NULL OR buyerid IS NULL OR eventid IS NULL OR qtysold IS NULL
            OR pricepaid IS NULL AS missing,
        pricepaid <= 0 OR commission >= pricepaid AS bad,
        (buyerid IS NOT NULL AND buyerid NOT IN (SELECT userid FROM ticket_users))
            OR (sellerid IS NOT NULL AND sellerid NOT IN (SELECT userid FROM ticket_users)) AS stranger
    FROM sale_changes
)
GROUP BY hour_start
