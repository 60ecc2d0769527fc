SELECT c.sku, c.snapshot_date, c.previous_date, c.previous_units, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units_sold,
       c.on_hand_units, CAST(c.on_hand_units - c.previous_units + coalesce(sum(s.quantity), 0) AS BIGINT) AS unexplained_units
FROM (
    SELECT sku, snapshot_date, on_hand_units, lag(snapshot_date) OVER w AS previous_date, lag(on_hand_units) OVER w AS previous_units
    FROM fct_inventory_snapshot WHERE on_hand_units IS NOT NULL WINDOW w AS (PARTITION BY sku ORDER BY snapshot_date)
) c
LEFT JOIN (SELECT i.sku, i.quantity, CAST(o.order_ts AS DATE) AS day FROM clean_order_items i JOIN clean_orders o ON o.order_id = i.order_id) s
    ON s.sku = c.sku AND s.day > c.previous_date AND s.day <= c.snapshot_date
WHERE c.previous_date IS NOT NULL
GROUP BY c.sku, c.snapshot_date, c.previous_date, c.previous_units, c.on_hand_units
