SELECT sku, units_sold, CAST(units_sold AS DOUBLE) / days AS avg_daily_units,
       CAST(greatest(5, (units_sold * 21) // days) AS BIGINT) AS reorder_point,
       CAST(greatest(3 * greatest(5, (units_sold * 21) // days), 20) AS BIGINT) AS order_up_to
FROM (
    SELECT p.sku, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units_sold,
           (SELECT greatest(count(*), 1) FROM dim_date) AS days
    FROM dim_product p LEFT JOIN fct_orders f ON p.sku = f.sku GROUP BY p.sku
)
