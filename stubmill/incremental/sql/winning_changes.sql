-- The latest change of each sale.
SELECT * FROM sale_changes QUALIFY row_number() OVER (PARTITION BY salesid ORDER BY change_no DESC) = 1
