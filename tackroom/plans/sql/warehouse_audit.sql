SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS success FROM (
    SELECT 1 AS k, 'dim_product populated' AS check_name, CASE WHEN (SELECT count(*) FROM dim_product) > 0 THEN 0 ELSE 1 END AS violations
    UNION ALL SELECT 2, 'fct_orders populated', CASE WHEN (SELECT count(*) FROM fct_orders) > 0 THEN 0 ELSE 1 END
    UNION ALL SELECT 3, 'mart_sku_velocity populated', CASE WHEN (SELECT count(*) FROM mart_sku_velocity) > 0 THEN 0 ELSE 1 END
    UNION ALL SELECT 4, 'mart_channel_performance populated', CASE WHEN (SELECT count(*) FROM mart_channel_performance) > 0 THEN 0 ELSE 1 END
    UNION ALL SELECT 5, 'fct_orders orphan lines', (SELECT count(*) FROM fct_orders f WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.sku = f.sku))
    UNION ALL SELECT 6, 'fct_orders quantity <= 0', (SELECT count(*) FROM fct_orders WHERE quantity <= 0)
) ORDER BY k
