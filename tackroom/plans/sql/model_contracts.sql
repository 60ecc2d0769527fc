SELECT model, column_name, test, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
    SELECT 1 AS k, 'dim_product' AS model, 'sku' AS column_name, 'unique' AS test,
           (SELECT count(*) FROM (SELECT sku FROM dim_product WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1)) AS violations
    UNION ALL SELECT 2, 'dim_product', 'sku', 'not_null', (SELECT count(*) FROM dim_product WHERE sku IS NULL)
    UNION ALL SELECT 3, 'dim_product', 'category', 'not_null', (SELECT count(*) FROM dim_product WHERE category IS NULL)
    UNION ALL SELECT 4, 'dim_product', 'category', 'accepted',
           (SELECT count(*) FROM dim_product WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM category_list))
    UNION ALL SELECT 5, 'dim_product', 'msrp', 'not_null', (SELECT count(*) FROM dim_product WHERE msrp IS NULL)
    UNION ALL SELECT 6, 'dim_product', 'gross_margin', 'not_null', (SELECT count(*) FROM dim_product WHERE gross_margin IS NULL)
    UNION ALL SELECT 7, 'dim_channel', 'channel', 'unique',
           (SELECT count(*) FROM (SELECT channel FROM dim_channel WHERE channel IS NOT NULL GROUP BY channel HAVING count(*) > 1))
    UNION ALL SELECT 8, 'dim_channel', 'channel', 'not_null', (SELECT count(*) FROM dim_channel WHERE channel IS NULL)
    UNION ALL SELECT 9, 'dim_date', 'date_day', 'unique',
           (SELECT count(*) FROM (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1))
    UNION ALL SELECT 10, 'dim_date', 'date_day', 'not_null', (SELECT count(*) FROM dim_date WHERE date_day IS NULL)
    UNION ALL SELECT 11, 'fct_orders', 'order_line_key', 'unique',
           (SELECT count(*) FROM (SELECT order_line_key FROM fct_orders WHERE order_line_key IS NOT NULL GROUP BY order_line_key HAVING count(*) > 1))
    UNION ALL SELECT 12, 'fct_orders', 'order_line_key', 'not_null', (SELECT count(*) FROM fct_orders WHERE order_line_key IS NULL)
    UNION ALL SELECT 13, 'fct_orders', 'sku', 'not_null', (SELECT count(*) FROM fct_orders WHERE sku IS NULL)
    UNION ALL SELECT 14, 'fct_orders', 'sku', 'relationships',
           (SELECT count(*) FROM fct_orders f WHERE f.sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.sku = f.sku))
    UNION ALL SELECT 15, 'fct_orders', 'channel', 'relationships',
           (SELECT count(*) FROM fct_orders f WHERE f.channel IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_channel c WHERE c.channel = f.channel))
    UNION ALL SELECT 16, 'fct_orders', 'quantity', 'not_null', (SELECT count(*) FROM fct_orders WHERE quantity IS NULL)
    UNION ALL SELECT 17, 'fct_orders', 'unit_price', 'not_null', (SELECT count(*) FROM fct_orders WHERE unit_price IS NULL)
    UNION ALL SELECT 18, 'fct_inventory_snapshot', 'sku', 'not_null', (SELECT count(*) FROM fct_inventory_snapshot WHERE sku IS NULL)
    UNION ALL SELECT 19, 'fct_inventory_snapshot', 'sku', 'relationships',
           (SELECT count(*) FROM fct_inventory_snapshot v WHERE v.sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.sku = v.sku))
    UNION ALL SELECT 20, 'mart_sku_velocity', 'sku', 'unique',
           (SELECT count(*) FROM (SELECT sku FROM mart_sku_velocity WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1))
    UNION ALL SELECT 21, 'mart_sku_velocity', 'sku', 'not_null', (SELECT count(*) FROM mart_sku_velocity WHERE sku IS NULL)
    UNION ALL SELECT 22, 'mart_sku_velocity', 'stockout_risk', 'accepted',
           (SELECT count(*) FROM mart_sku_velocity WHERE stockout_risk IS NOT NULL
               AND stockout_risk NOT IN ('no_recent_sales', 'reorder_now', 'watch', 'healthy'))
    UNION ALL SELECT 23, 'mart_channel_performance', 'channel', 'unique',
           (SELECT count(*) FROM (SELECT channel FROM mart_channel_performance WHERE channel IS NOT NULL GROUP BY channel HAVING count(*) > 1))
    UNION ALL SELECT 24, 'mart_channel_performance', 'channel', 'not_null', (SELECT count(*) FROM mart_channel_performance WHERE channel IS NULL)
) ORDER BY k
