-- Repeated sale and listing ids.
SELECT model, key_value, sum(copies)::BIGINT AS n_records, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM (
    SELECT 'stg_sales' AS model, salesid AS key_value, copies
        FROM (SELECT *, count(*) AS copies FROM ticket_sales GROUP BY ALL)
    UNION ALL SELECT 'stg_listings', listid, copies FROM (SELECT *, count(*) AS copies FROM listings GROUP BY ALL)
)
GROUP BY model, key_value HAVING sum(copies) > 1
