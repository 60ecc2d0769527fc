SELECT expectation, CAST(violations AS BIGINT) AS violations, violations = 0 AS success FROM (
    SELECT 1 AS k, 'order_items.order_id -> orders.order_id' AS expectation,
           (SELECT count(*) FROM clean_order_items i WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = i.order_id)) AS violations
    UNION ALL
    SELECT 2, 'order_items.sku -> dim_product.sku',
           (SELECT count(*) FROM clean_order_items i WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.sku = i.sku))
    UNION ALL
    SELECT 3, 'orders.channel -> dim_channel.channel',
           (SELECT count(*) FROM clean_orders o WHERE NOT EXISTS (SELECT 1 FROM dim_channel c WHERE c.channel = o.channel))
) ORDER BY k
