-- Monthly sales by the buyer's profile at the time.
SELECT
    date_trunc('month', saletime)::DATE AS sale_month, state AS buyer_state,
    IF(userid IS NULL, 'Unknown', ${interest_segment}) AS interest_segment,
    count(*) AS sales, count(DISTINCT buyerid) AS buyers, coalesce(sum(pricepaid), 0)::DECIMAL(18, 2) AS gross_revenue
FROM (FROM ticket_sales WHERE saletime IS NOT NULL)
ASOF LEFT JOIN (SELECT DISTINCT * FROM user_extracts) ON buyerid = userid AND saletime >= extract_at
GROUP BY ALL
