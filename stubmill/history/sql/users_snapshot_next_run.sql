-- What one more run, on the present user table, does to each user.
WITH open AS (SELECT *, count(*) OVER (PARTITION BY userid) AS so_far FROM ${user_versions} QUALIFY valid_to IS NULL)
SELECT user_id, action, changed_columns, versions, open_since, city, email
FROM (
    SELECT
        userid AS user_id,
        IF(o.userid IS NULL OR u.userid IS NULL, NULL, list_sum([
            (o.city IS DISTINCT FROM u.city)::INT, (o.state IS DISTINCT FROM u.state)::INT,
            (o.likesports IS DISTINCT FROM u.likesports)::INT, (o.likeconcerts IS DISTINCT FROM u.likeconcerts)::INT,
            (o.liketheatre IS DISTINCT FROM u.liketheatre)::INT, (o.likebroadway IS DISTINCT FROM u.likebroadway)::INT,
            (o.likemusicals IS DISTINCT FROM u.likemusicals)::INT
        ]))::INT AS changed_columns,
        CASE WHEN o.userid IS NULL THEN 'inserted' WHEN u.userid IS NULL THEN 'absent'
             WHEN changed_columns > 0 THEN 'changed' ELSE 'unchanged' END AS action,
        action IN ('inserted', 'changed') AS opens,
        coalesce(so_far, 0) + opens::INT AS versions,
        IF(opens, TIMESTAMP '2026-03-01 06:00', valid_from) AS open_since,
        IF(opens, u.city, o.city) AS city,
        IF(opens, u.email, o.email) AS email
    FROM open o FULL JOIN ticket_users u USING (userid)
)
