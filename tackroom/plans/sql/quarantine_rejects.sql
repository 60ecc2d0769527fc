SELECT entity, reject_reason, CAST(rejected_rows AS BIGINT) AS rejected_rows FROM (
    SELECT 'products' AS entity,
           CASE WHEN sku IS NULL THEN 'missing_sku' WHEN coalesce(msrp <= 0, true) THEN 'bad_msrp' END AS reject_reason,
           count(*) AS rejected_rows
    FROM p_parsed GROUP BY ALL
    UNION ALL
    SELECT 'orders', CASE WHEN order_id IS NULL THEN 'missing_order_id' WHEN order_ts IS NULL THEN 'bad_order_ts' END, count(*)
    FROM o_parsed GROUP BY ALL
    UNION ALL
    SELECT 'order_items', CASE WHEN sku IS NULL THEN 'missing_sku' WHEN coalesce(quantity <= 0, true) THEN 'bad_quantity'
                               WHEN coalesce(unit_price <= 0, true) THEN 'bad_price' END, count(*)
    FROM i_parsed GROUP BY ALL
    UNION ALL
    SELECT 'inventory_snapshots', CASE WHEN snapshot_date IS NULL THEN 'bad_date' WHEN sku IS NULL THEN 'missing_sku' END, count(*)
    FROM v_parsed GROUP BY ALL
) WHERE reject_reason IS NOT NULL
UNION ALL
SELECT * FROM (
    SELECT 'products' AS entity, 'duplicate' AS reject_reason,
           CAST((SELECT count(*) FROM p_parsed WHERE sku IS NOT NULL AND msrp > 0) - (SELECT count(*) FROM clean_products) AS BIGINT) AS rejected_rows
    UNION ALL
    SELECT 'orders', 'duplicate',
           (SELECT count(*) FROM o_parsed WHERE order_id IS NOT NULL AND order_ts IS NOT NULL) - (SELECT count(*) FROM clean_orders)
    UNION ALL
    SELECT 'order_items', 'duplicate',
           (SELECT count(*) FROM i_parsed WHERE sku IS NOT NULL AND quantity > 0 AND unit_price > 0) - (SELECT count(*) FROM clean_order_items)
    UNION ALL
    SELECT 'inventory_snapshots', 'duplicate',
           (SELECT count(*) FROM v_parsed WHERE snapshot_date IS NOT NULL AND sku IS NOT NULL) - (SELECT count(*) FROM clean_inventory)
) WHERE rejected_rows > 0
