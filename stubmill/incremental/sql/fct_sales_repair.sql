-- The sales whose rows in the fact, after one incremental run, are not those of a full refresh.
WITH taken_in AS ${sales_after_incremental_run}, changed AS ${changed_sales},
stored AS (WITH ticket_sales AS (FROM taken_in) FROM ${fct_sales}),
wanted AS (WITH ticket_sales AS (FROM changed) FROM ${fct_sales}),
drifted AS (SELECT DISTINCT sale_id FROM ((FROM stored EXCEPT ALL FROM wanted)
    UNION (FROM wanted EXCEPT ALL FROM stored)))
SELECT
    sale_id, CASE WHEN s.n IS NULL THEN 'insert' WHEN w.n IS NULL THEN 'delete' ELSE 'update' END AS action,
    coalesce(s.n, 0) AS rows_removed, coalesce(w.n, 0) AS rows_added
FROM drifted
LEFT JOIN (SELECT sale_id, count(*) AS n FROM stored GROUP BY 1) s USING (sale_id)
LEFT JOIN (SELECT sale_id, count(*) AS n FROM wanted GROUP BY 1) w USING (sale_id)
