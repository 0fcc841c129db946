-- The sales on which the fact differs from its source after one incremental run.
WITH fact AS (SELECT salesid, count(*) n, sum(pricepaid) p, sum(commission) c FROM ${sales_after_incremental_run}
    GROUP BY 1),
source AS (SELECT salesid, count(*) n, sum(pricepaid) p, sum(commission) c FROM ${changed_sales} GROUP BY 1)
SELECT
    salesid AS sale_id, IF(f.n IS NULL, 'missing', 'stale') AS drift, coalesce(f.n, 0) AS fact_rows, s.n AS source_rows,
    f.p::DECIMAL(18, 2) AS fact_price_paid, s.p::DECIMAL(18, 2) AS source_price_paid,
    f.c::DECIMAL(18, 2) AS fact_commission, s.c::DECIMAL(18, 2) AS source_commission
FROM source s LEFT JOIN fact f USING (salesid)
WHERE f.n IS DISTINCT FROM s.n OR f.p IS DISTINCT FROM s.p OR f.c IS DISTINCT FROM s.c
