SELECT 'products' AS entity, CAST(count(*) AS BIGINT) AS rows FROM products
UNION ALL SELECT 'orders', count(*) FROM order_headers
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'inventory_snapshots', count(*) FROM inventory_snapshots
