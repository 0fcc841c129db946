-- The user dimension.
SELECT
    user_id, total_purchases, total_spent, first_name, last_name, city, likes_sports, likes_theatre,
    likes_concerts, likes_broadway, likes_musicals, total_sales, total_earned, total_listings,
    total_listed_value, avg_ticket_price, avg_order_value, first_purchase_at, last_purchase_at
FROM ${int_user_stats}
