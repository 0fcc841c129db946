-- The checks of the marts.
WITH fact AS MATERIALIZED ${fct_sales}, dim AS MATERIALIZED ${dim_users},
weekly AS MATERIALIZED ${mart_sales_by_category}, shows AS MATERIALIZED ${mart_top_events},
houses AS MATERIALIZED ${mart_venue_performance}, segments AS MATERIALIZED ${mart_user_segments}
SELECT *, IF(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('fct_sales', 'unique', 'fct_sale_sk',
        (SELECT count(*) FROM (SELECT fct_sale_sk FROM fact GROUP BY 1 HAVING count(fct_sale_sk) > 1))),
    ('fct_sales', 'unique', 'sale_id',
        (SELECT count(*) FROM (SELECT sale_id FROM fact GROUP BY 1 HAVING count(sale_id) > 1))),
    ('fct_sales', 'not_null', 'fct_sale_sk', (SELECT count(*) FROM fact WHERE fct_sale_sk IS NULL)),
    ('fct_sales', 'not_null', 'sale_id', (SELECT count(*) FROM fact WHERE sale_id IS NULL)),
    ('fct_sales', 'not_null', 'event_id', (SELECT count(*) FROM fact WHERE event_id IS NULL)),
    ('fct_sales', 'not_null', 'buyer_id', (SELECT count(*) FROM fact WHERE buyer_id IS NULL)),
    ('fct_sales', 'not_null', 'seller_id', (SELECT count(*) FROM fact WHERE seller_id IS NULL)),
    ('fct_sales', 'not_null', 'price_paid', (SELECT count(*) FROM fact WHERE price_paid IS NULL)),
    ('fct_sales', 'not_null', 'net_revenue', (SELECT count(*) FROM fact WHERE net_revenue IS NULL)),
    ('fct_sales', 'is_positive', 'price_paid', (SELECT count(*) FROM fact WHERE price_paid <= 0)),
    ('fct_sales', 'is_positive', 'net_revenue', (SELECT count(*) FROM fact WHERE net_revenue <= 0)),
    ('fct_sales', 'relationships', 'buyer_id', (SELECT count(buyer_id) FROM fact ANTI JOIN dim ON user_id = buyer_id)),
    ('fct_sales', 'relationships', 'seller_id',
        (SELECT count(seller_id) FROM fact ANTI JOIN dim ON user_id = seller_id)),
    ('fct_sales', 'non_negative', 'net_revenue', (SELECT count(*) FROM fact WHERE net_revenue < 0)),
    ('fct_sales', 'below_price', 'commission', (SELECT count(*) FROM fact WHERE commission >= price_paid)),
    ('fct_sales', 'accepted_values', 'category_group', (SELECT count(DISTINCT category_group) FROM fact
        WHERE category_group NOT IN ('Sports', 'Shows', 'Concerts'))),
    ('dim_users', 'unique', 'user_id',
        (SELECT count(*) FROM (SELECT user_id FROM dim GROUP BY 1 HAVING count(user_id) > 1))),
    ('dim_users', 'not_null', 'user_id', (SELECT count(*) FROM dim WHERE user_id IS NULL)),
    ('dim_users', 'not_null', 'total_purchases', (SELECT count(*) FROM dim WHERE total_purchases IS NULL)),
    ('dim_users', 'not_null', 'total_spent', (SELECT count(*) FROM dim WHERE total_spent IS NULL)),
    ('mart_sales_by_category', 'not_null', 'category_name', (SELECT count(*) FROM weekly WHERE category_name IS NULL)),
    ('mart_sales_by_category', 'not_null', 'sale_year', (SELECT count(*) FROM weekly WHERE sale_year IS NULL)),
    ('mart_sales_by_category', 'not_null', 'gross_revenue', (SELECT count(*) FROM weekly WHERE gross_revenue IS NULL)),
    ('mart_sales_by_category', 'not_null', 'net_revenue', (SELECT count(*) FROM weekly WHERE net_revenue IS NULL)),
    ('mart_top_events', 'not_null', 'event_id', (SELECT count(*) FROM shows WHERE event_id IS NULL)),
    ('mart_top_events', 'not_null', 'event_name', (SELECT count(*) FROM shows WHERE event_name IS NULL)),
    ('mart_top_events', 'is_positive', 'gross_revenue', (SELECT count(*) FROM shows WHERE gross_revenue <= 0)),
    ('mart_top_events', 'is_positive', 'net_revenue', (SELECT count(*) FROM shows WHERE net_revenue <= 0)),
    ('mart_top_events', 'is_positive', 'total_tickets_sold',
        (SELECT count(*) FROM shows WHERE total_tickets_sold <= 0)),
    ('mart_venue_performance', 'unique', 'venue_id',
        (SELECT count(*) FROM (SELECT venue_id FROM houses GROUP BY 1 HAVING count(venue_id) > 1))),
    ('mart_venue_performance', 'not_null', 'venue_id', (SELECT count(*) FROM houses WHERE venue_id IS NULL)),
    ('mart_venue_performance', 'not_null', 'venue_name', (SELECT count(*) FROM houses WHERE venue_name IS NULL)),
    ('mart_venue_performance', 'is_positive', 'total_net_revenue',
        (SELECT count(*) FROM houses WHERE total_net_revenue <= 0)),
    ('mart_user_segments', 'unique', 'user_id',
        (SELECT count(*) FROM (SELECT user_id FROM segments GROUP BY 1 HAVING count(user_id) > 1))),
    ('mart_user_segments', 'not_null', 'user_id', (SELECT count(*) FROM segments WHERE user_id IS NULL)),
    ('mart_user_segments', 'not_null', 'buyer_segment', (SELECT count(*) FROM segments WHERE buyer_segment IS NULL)),
    ('mart_user_segments', 'not_null', 'seller_segment', (SELECT count(*) FROM segments WHERE seller_segment IS NULL)),
    ('mart_user_segments', 'not_null', 'interest_segment',
        (SELECT count(*) FROM segments WHERE interest_segment IS NULL)),
    ('mart_user_segments', 'accepted_values', 'buyer_segment', (SELECT count(DISTINCT buyer_segment) FROM segments
        WHERE buyer_segment NOT IN ('VIP', 'Regular', 'Occasional', 'Inactive'))),
    ('mart_user_segments', 'accepted_values', 'seller_segment', (SELECT count(DISTINCT seller_segment) FROM segments
        WHERE seller_segment NOT IN ('Power Seller', 'Active Seller', 'New Seller', 'Buyer Only'))),
    ('mart_user_segments', 'accepted_values', 'interest_segment', (SELECT count(DISTINCT interest_segment) FROM segments
        WHERE interest_segment NOT IN ('Sports', 'Concerts', 'Shows', 'General')))
) t(model, check_name, column_name, failures)
