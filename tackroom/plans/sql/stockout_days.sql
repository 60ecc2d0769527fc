SELECT c.sku, c.first_day, c.last_day, c.days_counted, c.days_out, c.days_below, CAST(coalesce(r.longest, 0) AS BIGINT) AS longest_out_run
FROM (
    SELECT sku, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day, CAST(count(*) AS BIGINT) AS days_counted,
           CAST(count(*) FILTER (WHERE on_hand_units <= 0) AS BIGINT) AS days_out,
           CAST(count(*) FILTER (WHERE below_reorder_point) AS BIGINT) AS days_below
    FROM fct_inventory_snapshot GROUP BY sku
) c
LEFT JOIN (
    SELECT sku, max(n) AS longest FROM (
        SELECT sku, grp, count(*) AS n FROM (
            SELECT sku, snapshot_date - CAST(row_number() OVER (PARTITION BY sku ORDER BY snapshot_date) AS INTEGER) AS grp
            FROM fct_inventory_snapshot WHERE on_hand_units <= 0
        ) GROUP BY sku, grp
    ) GROUP BY sku
) r ON c.sku = r.sku
