-- The data lines of the feed's files, cell by cell.
WITH lines AS (
    SELECT file_name, dropped_at, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS parts FROM feed_files
        WHERE starts_with(file_name, 'sales-feed/'))
),
cells AS (
    SELECT *, [nullif(regexp_replace(cell, '^"(.*)"$', '\1'), '') FOR cell IN string_split(line, ',')] AS c
    FROM lines WHERE line_no > 1 AND line <> ''
)
SELECT
    file_name, dropped_at, line_no,
    try_cast(c[1] AS BIGINT) AS sale_id, try_cast(c[2] AS BIGINT) AS listing_id, try_cast(c[3] AS BIGINT) AS seller_id,
    try_cast(c[4] AS BIGINT) AS buyer_id, try_cast(c[5] AS BIGINT) AS event_id, try_cast(c[6] AS BIGINT) AS date_id,
    try_cast(c[7] AS SMALLINT) AS qty_sold, try_cast(c[8] AS DECIMAL(8, 2)) AS price_paid,
    try_cast(c[9] AS DECIMAL(8, 2)) AS commission, try_strptime(c[10], '%Y-%m-%d %H:%M:%S') AS sale_at,
    len(c) <> 10
        OR list_bool_or([x IS NOT NULL AND NOT (regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL)
            FOR x IN c[1:7]])
        OR (c[7] IS NOT NULL AND qty_sold IS NULL)
        OR list_bool_or([x IS NOT NULL AND NOT regexp_full_match(x, '-?[0-9]{1,6}(\.[0-9]{1,2})?') FOR x IN c[8:9]])
        OR (c[10] IS NOT NULL AND (strftime(sale_at, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM c[10] OR year(sale_at) < 1))
        AS malformed
FROM cells
