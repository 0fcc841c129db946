-- The sales fact after a full load.
SELECT
    md5(sale_id::VARCHAR) AS fct_sale_sk, sale_id, event_id, buyer_id, seller_id, price_paid, net_revenue,
    category_group, listing_id, quantity_sold, commission, commission_rate, sale_at, sale_date, sale_year,
    sale_week, is_holiday, event_name, event_start_at, category_id, category_name, venue_id, venue_name,
    venue_city, venue_seats
FROM ${int_sales_enriched}
