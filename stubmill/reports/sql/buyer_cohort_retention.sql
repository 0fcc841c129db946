-- Buyers by the month of their first purchase.
WITH sales AS (
    SELECT *, date_trunc('month', min(saletime) OVER (PARTITION BY buyerid))::DATE AS cohort_month
    FROM ticket_sales WHERE saletime IS NOT NULL AND buyerid IN (SELECT userid FROM ticket_users)
),
cohorts AS (SELECT cohort_month, count(DISTINCT buyerid) AS cohort_size FROM sales GROUP BY 1)
SELECT
    cohort_month, date_diff('month', cohort_month, saletime::DATE)::INT AS months_since,
    count(DISTINCT buyerid) AS active_buyers,
    cohort_size, active_buyers / cohort_size AS retention, coalesce(sum(pricepaid), 0)::DECIMAL(18, 2) AS gross_revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
