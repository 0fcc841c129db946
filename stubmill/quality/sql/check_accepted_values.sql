-- Category groups outside the accepted set.
SELECT model, bad_value, count(*) AS n_records
FROM (
    SELECT 'stg_categories' AS model, catgroup AS bad_value FROM categories
    UNION ALL SELECT 'fct_sales', category_group FROM ${int_sales_enriched}
)
WHERE bad_value NOT IN ('Sports', 'Shows', 'Concerts')
GROUP BY ALL
