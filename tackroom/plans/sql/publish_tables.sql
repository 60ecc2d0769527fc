SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean_products
UNION ALL SELECT 'orders', count(*) FROM clean_orders
UNION ALL SELECT 'order_items', count(*) FROM clean_order_items
UNION ALL SELECT 'inventory_snapshots', count(*) FROM clean_inventory
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fct_orders', count(*) FROM fct_orders
UNION ALL SELECT 'fct_inventory_snapshot', count(*) FROM fct_inventory_snapshot
UNION ALL SELECT 'mart_sku_velocity', count(*) FROM mart_sku_velocity
UNION ALL SELECT 'mart_channel_performance', count(*) FROM mart_channel_performance
