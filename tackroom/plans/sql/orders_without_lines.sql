SELECT h.order_id, h.first_at AS first_delivered_at
FROM (SELECT order_id, min(CAST(_extracted_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS first_at FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id) h
LEFT JOIN (SELECT order_id, min(CAST(_extracted_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS first_at FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id) i
    ON i.order_id = h.order_id
WHERE (i.first_at IS NULL OR i.first_at > h.first_at + INTERVAL 7 DAY)
    AND h.first_at + INTERVAL 7 DAY < (
        SELECT max(CAST(_extracted_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') FROM (
            SELECT order_id, _extracted_at FROM order_headers UNION ALL SELECT order_id, _extracted_at FROM order_items
        ) WHERE order_id IS NOT NULL
    )
