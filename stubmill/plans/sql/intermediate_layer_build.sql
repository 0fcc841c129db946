-- The checks of the intermediate tables.
WITH sales AS MATERIALIZED ${int_sales_enriched}, stats AS MATERIALIZED ${int_user_stats}
SELECT *, IF(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('int_sales_enriched', 'unique', 'sale_id',
        (SELECT count(*) FROM (SELECT sale_id FROM sales GROUP BY 1 HAVING count(sale_id) > 1))),
    ('int_sales_enriched', 'not_null', 'sale_id', (SELECT count(*) FROM sales WHERE sale_id IS NULL)),
    ('int_sales_enriched', 'not_null', 'event_id', (SELECT count(*) FROM sales WHERE event_id IS NULL)),
    ('int_sales_enriched', 'not_null', 'buyer_id', (SELECT count(*) FROM sales WHERE buyer_id IS NULL)),
    ('int_sales_enriched', 'not_null', 'seller_id', (SELECT count(*) FROM sales WHERE seller_id IS NULL)),
    ('int_sales_enriched', 'not_null', 'price_paid', (SELECT count(*) FROM sales WHERE price_paid IS NULL)),
    ('int_sales_enriched', 'not_null', 'net_revenue', (SELECT count(*) FROM sales WHERE net_revenue IS NULL)),
    ('int_sales_enriched', 'not_null', 'commission_rate', (SELECT count(*) FROM sales WHERE commission_rate IS NULL)),
    ('int_sales_enriched', 'is_positive', 'price_paid', (SELECT count(*) FROM sales WHERE price_paid <= 0)),
    ('int_sales_enriched', 'is_positive', 'net_revenue', (SELECT count(*) FROM sales WHERE net_revenue <= 0)),
    ('int_user_stats', 'unique', 'user_id',
        (SELECT count(*) FROM (SELECT user_id FROM stats GROUP BY 1 HAVING count(user_id) > 1))),
    ('int_user_stats', 'not_null', 'user_id', (SELECT count(*) FROM stats WHERE user_id IS NULL)),
    ('int_user_stats', 'not_null', 'username', (SELECT count(*) FROM stats WHERE username IS NULL)),
    ('int_user_stats', 'not_null', 'total_purchases', (SELECT count(*) FROM stats WHERE total_purchases IS NULL)),
    ('int_user_stats', 'not_null', 'total_spent', (SELECT count(*) FROM stats WHERE total_spent IS NULL)),
    ('int_user_stats', 'not_null', 'total_listings', (SELECT count(*) FROM stats WHERE total_listings IS NULL))
) t(model, check_name, column_name, failures)
