-- Sales that name a user who does not exist.
SELECT column_name, missing_user_id, salesid AS sale_id, pricepaid AS price_paid, saletime AS sale_at
FROM (
    SELECT *, 'buyer_id' AS column_name, buyerid AS missing_user_id FROM ticket_sales
    UNION ALL SELECT *, 'seller_id', sellerid FROM ticket_sales
)
WHERE missing_user_id IS NOT NULL AND missing_user_id NOT IN (SELECT userid FROM ticket_users)
