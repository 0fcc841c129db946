-- The latest 50 statements of real users.
SELECT
    (row_number() OVER (ORDER BY start_time DESC, query_id DESC))::INT AS position, query_id, status, start_time,
    round(elapsed_time::DECIMAL(30, 0) * 0.000001, 2)::DECIMAL(18, 2) AS elapsed_sec,
    substring(query_text, 1, 200) AS query_text
FROM query_log WHERE user_id > 1 QUALIFY position <= 50
