-- The history as it stood on 15 August 2025.
SELECT
    user_id, valid_from, valid_to, city, state, email,
    likes_sports, likes_concerts, likes_theatre, likes_broadway, likes_musicals
FROM ${users_snapshot}
WHERE valid_from <= TIMESTAMP '2025-08-15' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-08-15')
