-- Only the rows that the incremental run selected have a channel.
SELECT salesid AS sale_id, pricepaid AS price_paid, saletime AS sale_at, channel FROM ${sales_after_incremental_run}
