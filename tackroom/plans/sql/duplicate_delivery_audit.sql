SELECT 'products' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM products) AS rows_in,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * EXCLUDE (_extracted_at, _source) FROM products)) AS distinct_contents
UNION ALL
SELECT 'order_headers', (SELECT count(*) FROM order_headers), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_extracted_at, _source) FROM order_headers))
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_extracted_at, _source) FROM order_items))
UNION ALL
SELECT 'inventory_snapshots', (SELECT count(*) FROM inventory_snapshots), (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_snapshots)),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_extracted_at, _source) FROM inventory_snapshots))
