-- Live orders by customer and status. Money is added up and divided in whole cents.
WITH totals AS (
    SELECT customer_id, status, count(*) AS orders, sum(quantity) AS units, sum(cents) AS cents, count(cents) AS priced
    FROM (SELECT *, (try_cast(total_price::VARCHAR AS DECIMAL(12, 2)) * 100)::BIGINT AS cents FROM order_state)
    WHERE is_deleted IS NOT TRUE
    GROUP BY ALL
)
SELECT customer_id, status, orders AS total_orders, units::BIGINT AS total_units_ordered,
       cents / 100 AS total_revenue_eur,
       sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)) / 100 AS avg_order_value_eur
FROM totals
