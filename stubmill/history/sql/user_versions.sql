-- The extract rows that open a version, with the span in which each holds.
SELECT *, extract_at AS valid_from, lead(extract_at) OVER (PARTITION BY userid ORDER BY extract_at) AS valid_to
FROM (
    SELECT * FROM (
        SELECT DISTINCT *, to_json([city, state]) || to_json([likesports, likeconcerts, liketheatre, likebroadway,
            likemusicals]) AS tracked
        FROM user_extracts
    )
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY userid ORDER BY extract_at)
)
