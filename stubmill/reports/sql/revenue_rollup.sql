-- Revenue with subtotals.
SELECT
    CASE grouping(sale_year, category_group, category_name)
        WHEN 0 THEN 'category' WHEN 1 THEN 'group' WHEN 3 THEN 'year' ELSE 'total' END AS level,
    sale_year, category_group, category_name, count(DISTINCT sale_id) AS total_sales,
    count(DISTINCT buyer_id) AS buyers,
    sum(price_paid)::DECIMAL(18, 2) AS gross_revenue, sum(net_revenue)::DECIMAL(18, 2) AS net_revenue
FROM ${int_sales_enriched}
GROUP BY ROLLUP (sale_year, category_group, category_name)
