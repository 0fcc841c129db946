-- The user history, with each user's versions numbered.
SELECT
    user_id, (row_number() OVER (PARTITION BY user_id ORDER BY valid_from))::INT AS version_no, valid_from, valid_to,
    city, state, likes_sports, likes_concerts, likes_theatre, likes_broadway, likes_musicals
FROM ${users_snapshot}
