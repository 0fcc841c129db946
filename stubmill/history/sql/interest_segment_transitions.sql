-- Users who change their interest segment at each extract.
SELECT extract_at, from_segment, to_segment, count(*) AS users
FROM (
    SELECT *, lag(to_segment) OVER (PARTITION BY userid ORDER BY extract_at) AS from_segment
    FROM (SELECT DISTINCT userid, extract_at, ${interest_segment} AS to_segment FROM user_extracts)
)
WHERE from_segment IS DISTINCT FROM to_segment
GROUP BY ALL
