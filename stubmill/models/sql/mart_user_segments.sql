-- Every user's three segments.
SELECT
    user_id, u.username, u.city, u.state,
    total_purchases, total_spent, avg_order_value, total_sales, total_earned, total_listings,
    ${buyer_segment} AS buyer_segment,
    ['Buyer Only', 'New Seller', 'Active Seller', 'Active Seller', 'Active Seller', 'Power Seller']
        [least(total_listings, 5) + 1] AS seller_segment,
    ${interest_segment} AS interest_segment
FROM ${int_user_stats} JOIN ticket_users u ON userid = user_id
