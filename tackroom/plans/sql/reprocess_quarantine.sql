p_taken AS (
    SELECT trim(sku, ' ') AS sku, replace(msrp, '$', '') AS msrp
    FROM products
    WHERE sku IS NOT NULL AND NOT coalesce(
        CASE WHEN regexp_full_match(msrp, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(msrp AS DECIMAL(18,4)) END > 0, false)
),
p_valid AS (
    SELECT sku FROM p_taken
    WHERE CASE WHEN regexp_full_match(msrp, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(msrp AS DECIMAL(18,4)) END > 0
),
v_taken AS (
    SELECT snapshot_date, trim(sku, ' ') AS sku
    FROM inventory_snapshots
    WHERE NOT coalesce(regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_strptime(snapshot_date, '%Y-%m-%d') IS NOT NULL, false)
),
v_valid AS (
    SELECT CAST(try_strptime(snapshot_date, '%Y/%m/%d') AS DATE) AS snapshot_date, sku
    FROM v_taken
    WHERE regexp_full_match(snapshot_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
      AND try_strptime(snapshot_date, '%Y/%m/%d') IS NOT NULL AND sku IS NOT NULL
)
SELECT 'products' AS entity, (SELECT count(*) FROM p_taken) AS quarantined_rows, (SELECT count(*) FROM p_valid) AS repaired_rows,
       (SELECT count(DISTINCT sku) FROM p_valid WHERE sku NOT IN (SELECT sku FROM clean_products)) AS added_rows
UNION ALL
SELECT 'inventory_snapshots', (SELECT count(*) FROM v_taken), (SELECT count(*) FROM v_valid),
       (SELECT count(*) FROM (SELECT snapshot_date, sku FROM v_valid EXCEPT SELECT snapshot_date, sku FROM clean_inventory))
