SELECT entity, CAST(lag_days AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT 'orders' AS entity,
           CAST(CAST(timezone('UTC', CAST(_extracted_at AS TIMESTAMPTZ)) AS DATE) - CAST(order_ts AS DATE) AS INTEGER) AS lag_days
    FROM o_parsed WHERE order_ts IS NOT NULL
    UNION ALL
    SELECT 'order_items',
           CAST(CAST(timezone('UTC', CAST(r._extracted_at AS TIMESTAMPTZ)) AS DATE) - CAST(o.order_ts AS DATE) AS INTEGER)
    FROM order_items r JOIN clean_orders o ON r.order_id = o.order_id
) GROUP BY entity, lag_days
