SELECT reason, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_gross) AS DECIMAL(18,2)) AS gross
FROM (
    SELECT i.quantity, i.line_gross,
           CASE WHEN o.order_id IS NULL THEN 'no_order'
                WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.sku = i.sku) THEN 'no_product'
                WHEN coalesce(o.channel NOT IN ('amazon', 'walmart', 'ebay', 'etsy', 'faire'), true) THEN 'no_channel' END AS reason
    FROM clean_order_items i LEFT JOIN clean_orders o ON i.order_id = o.order_id
) WHERE reason IS NOT NULL GROUP BY reason
