-- Sales made within 24 hours of their listing.
SELECT DISTINCT
    listid AS listing_id, listtime AS listed_at, priceperticket AS price_per_ticket, salesid AS sale_id,
    saletime AS sale_at,
    qtysold AS quantity_sold, (epoch_us(saletime) - epoch_us(listtime)) // 1000000 AS seconds_to_sale
FROM listings JOIN ticket_sales USING (listid)
WHERE saletime BETWEEN listtime AND listtime + INTERVAL 24 HOURS
