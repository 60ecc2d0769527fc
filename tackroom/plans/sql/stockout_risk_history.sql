SELECT v.sku, v.snapshot_date, CAST(coalesce(s.units_28d, 0) AS BIGINT) AS units_28d, v.on_hand_units, v.reorder_point,
       CAST(CASE WHEN coalesce(s.units_28d, 0) > 0 AND v.on_hand_units IS NOT NULL THEN
           CAST(sign(v.on_hand_units) * ((2 * abs(CAST(v.on_hand_units AS HUGEINT) * 28) * 10 + s.units_28d) // (2 * CAST(s.units_28d AS HUGEINT))) AS DECIMAL(18,0))
           * CAST(0.1 AS DECIMAL(2,1)) END AS DECIMAL(12,1)) AS days_of_cover,
       CASE WHEN coalesce(s.units_28d, 0) = 0 THEN 'no_recent_sales'
            WHEN CAST(v.on_hand_units AS BIGINT) * 28 < 21 * s.units_28d THEN 'reorder_now'
            WHEN CAST(v.on_hand_units AS BIGINT) * 28 < 42 * s.units_28d THEN 'watch'
            ELSE 'healthy' END AS stockout_risk
FROM fct_inventory_snapshot v
LEFT JOIN (
    SELECT i.sku, i.snapshot_date, sum(f.quantity) AS units_28d
    FROM fct_inventory_snapshot i JOIN fct_orders f
      ON f.sku = i.sku AND f.order_date > i.snapshot_date - 28 AND f.order_date <= i.snapshot_date
    GROUP BY i.sku, i.snapshot_date
) s ON s.sku = v.sku AND s.snapshot_date = v.snapshot_date
