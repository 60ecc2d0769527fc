SELECT t.table_name, t.row_count, g.passed FROM (
    SELECT 1 AS k, 'dim_product' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_product
    UNION ALL SELECT 2, 'dim_channel', count(*) FROM dim_channel
    UNION ALL SELECT 3, 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 4, 'fct_orders', count(*) FROM fct_orders
    UNION ALL SELECT 5, 'fct_inventory_snapshot', count(*) FROM fct_inventory_snapshot
    UNION ALL SELECT 6, 'mart_sku_velocity', count(*) FROM mart_sku_velocity
    UNION ALL SELECT 7, 'mart_channel_performance', count(*) FROM mart_channel_performance
) t CROSS JOIN gate g ORDER BY t.k
