SELECT 'products' AS entity, (SELECT count(*) FROM products) AS rows_in, (SELECT count(*) FROM clean_products) AS rows_out,
       (SELECT count(*) FROM products) - (SELECT count(*) FROM clean_products) AS rows_rejected
UNION ALL
SELECT 'orders', (SELECT count(*) FROM order_headers), (SELECT count(*) FROM clean_orders),
       (SELECT count(*) FROM order_headers) - (SELECT count(*) FROM clean_orders)
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM clean_order_items),
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM clean_order_items)
UNION ALL
SELECT 'inventory_snapshots', (SELECT count(*) FROM inventory_snapshots), (SELECT count(*) FROM clean_inventory),
       (SELECT count(*) FROM inventory_snapshots) - (SELECT count(*) FROM clean_inventory)
