-- Every user's profile and lifetime figures.
SELECT
    userid AS user_id, username, firstname AS first_name, lastname AS last_name, city, state,
    likesports AS likes_sports, likeconcerts AS likes_concerts, liketheatre AS likes_theatre,
    likebroadway AS likes_broadway, likemusicals AS likes_musicals,
    (SELECT count(*) FROM ticket_sales WHERE buyerid = userid) AS total_purchases,
    (SELECT coalesce(sum(pricepaid), 0) FROM ticket_sales WHERE buyerid = userid)::DECIMAL(18, 2) AS total_spent,
    (SELECT coalesce(avg(pricepaid), 0) FROM ticket_sales WHERE buyerid = userid) AS avg_order_value,
    (SELECT min(saletime) FROM ticket_sales WHERE buyerid = userid) AS first_purchase_at,
    (SELECT max(saletime) FROM ticket_sales WHERE buyerid = userid) AS last_purchase_at,
    (SELECT count(*) FROM ticket_sales WHERE sellerid = userid) AS total_sales,
    (SELECT coalesce(sum(pricepaid - commission), 0) FROM ticket_sales WHERE sellerid = userid)::DECIMAL(18, 2)
        AS total_earned,
    (SELECT count(*) FROM listings WHERE sellerid = userid) AS total_listings,
    (SELECT coalesce(sum(totalprice), 0) FROM listings WHERE sellerid = userid)::DECIMAL(18, 2) AS total_listed_value,
    (SELECT coalesce(avg(priceperticket), 0) FROM listings WHERE sellerid = userid) AS avg_ticket_price
FROM ticket_users
