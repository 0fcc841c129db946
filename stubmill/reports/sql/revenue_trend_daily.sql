-- Daily revenue without gaps.
WITH sales AS ${int_sales_enriched},
days AS (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date FROM sales),
daily AS (
    SELECT
        sale_date, count(sale_id) AS sales, coalesce(sum(price_paid), 0)::DECIMAL(18, 2) AS gross_revenue,
        coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS net_revenue
    FROM days LEFT JOIN sales USING (sale_date) GROUP BY 1
)
SELECT
    *,
    (sum(gross_revenue) OVER (ORDER BY sale_date ROWS 6 PRECEDING))::DECIMAL(18, 2) AS gross_7_days,
    (sum(gross_revenue) OVER (PARTITION BY year(sale_date) ORDER BY sale_date))::DECIMAL(18, 2) AS gross_year_to_date,
    IF(lag(gross_revenue, 7) OVER by_day = 0, 0,
        gross_revenue::DOUBLE / lag(gross_revenue, 7) OVER by_day) AS vs_last_week
FROM daily WINDOW by_day AS (ORDER BY sale_date)
