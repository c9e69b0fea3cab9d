-- The records that make live Silver orders equal the source.
WITH source AS (
    SELECT order_id, customer_id, product_id, quantity, total_price, status FROM source_orders
), silver AS (
    SELECT order_id, customer_id, product_id, quantity,
           try_cast(total_price::VARCHAR AS DECIMAL(12, 2)) AS total_price, status
    FROM order_state WHERE is_deleted IS NOT TRUE
)
SELECT order_id, op, customer_id, product_id, quantity, total_price, status,
       (SELECT coalesce(max(cdc_lsn), 0) + 1 FROM order_state) AS cdc_lsn
FROM (
    SELECT *, if(order_id IN (SELECT order_id FROM silver), 'u', 'c') AS op FROM (FROM source EXCEPT FROM silver)
    UNION ALL
    SELECT *, 'd' FROM silver ANTI JOIN source USING (order_id)
)
