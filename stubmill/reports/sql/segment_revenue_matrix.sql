-- Spend per buyer segment, interest segment and category group.
SELECT *, IF(sum(gross_revenue) OVER segment = 0, 0,
    gross_revenue::DOUBLE / sum(gross_revenue) OVER segment) AS revenue_share
FROM (
    SELECT
        buyer_segment, interest_segment, category_group, count(DISTINCT buyer_id) AS buyers, count(*) AS sales,
        coalesce(sum(price_paid), 0)::DECIMAL(18, 2) AS gross_revenue
    FROM ${int_sales_enriched} JOIN ${mart_user_segments} ON user_id = buyer_id
    GROUP BY ALL
)
WINDOW segment AS (PARTITION BY buyer_segment, interest_segment)
