-- The category mart rebuilt from the changed sales, marking the groups that a changed sale left or joined.
WITH original AS ${int_sales_enriched}, stored AS ${changed_sales}, ticket_sales AS (FROM stored),
touched AS (
    SELECT DISTINCT sale_year, sale_week, category_group, category_name
    FROM (FROM original UNION ALL FROM ${int_sales_enriched}) WHERE sale_id IN (SELECT salesid FROM sale_changes)
)
SELECT m.*, EXISTS (
    FROM touched t
    WHERE t.sale_year IS NOT DISTINCT FROM m.sale_year AND t.sale_week IS NOT DISTINCT FROM m.sale_week
      AND t.category_group IS NOT DISTINCT FROM m.category_group
          AND t.category_name IS NOT DISTINCT FROM m.category_name
) AS refreshed
FROM ${mart_sales_by_category} m
