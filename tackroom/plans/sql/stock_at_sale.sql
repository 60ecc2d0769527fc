SELECT f.order_id, f.sku, f.quantity, f.unit_price, f.order_date, c.snapshot_date AS count_date, c.on_hand_units,
       CAST(f.order_date - c.snapshot_date AS INTEGER) AS count_age_days, f.quantity > c.on_hand_units AS short
FROM fct_orders f
LEFT JOIN fct_inventory_snapshot c
    ON c.sku = f.sku AND c.snapshot_date = (
        SELECT max(i.snapshot_date) FROM fct_inventory_snapshot i
        WHERE i.sku = f.sku AND i.snapshot_date < f.order_date AND i.on_hand_units IS NOT NULL
    )
