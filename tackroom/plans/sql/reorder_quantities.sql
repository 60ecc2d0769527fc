SELECT v.sku, v.stockout_risk, v.units_28d, v.on_hand_units, r.order_up_to,
       CAST(greatest(0, r.order_up_to - v.on_hand_units) AS BIGINT) AS suggested_units
FROM mart_sku_velocity v
JOIN (
    SELECT sku, CAST(greatest(3 * greatest(5, (units_sold * 21) // days), 20) AS BIGINT) AS order_up_to
    FROM (
        SELECT p.sku, coalesce(sum(f.quantity), 0) AS units_sold, (SELECT greatest(count(*), 1) FROM dim_date) AS days
        FROM dim_product p LEFT JOIN fct_orders f ON p.sku = f.sku GROUP BY p.sku
    )
) r ON v.sku = r.sku
WHERE v.stockout_risk IN ('reorder_now', 'watch')
