-- Sales that break a money rule.
SELECT
    salesid AS sale_id, pricepaid AS price_paid, commission, (pricepaid - commission)::DECIMAL(9, 2) AS net_revenue,
    (pricepaid <= 0) IS TRUE AS price_not_positive, (net_revenue <= 0) IS TRUE AS revenue_not_positive,
    (net_revenue < 0) IS TRUE AS revenue_negative, (commission >= pricepaid) IS TRUE AS commission_not_below_price
FROM ticket_sales
WHERE pricepaid <= 0 OR commission >= pricepaid
