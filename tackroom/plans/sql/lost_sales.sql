SELECT sku, out_from, out_to, days_out, units_before, units_during,
       CAST((2 * missed * 100 + 28) // 56 AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS lost_units,
       CASE WHEN units_before = 0 THEN 0
            ELSE CAST((2 * missed * cents + 28 * units_before) // (56 * units_before) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS lost_revenue
FROM (
    SELECT *, greatest(0, CAST(days_out * units_before - 28 * units_during AS HUGEINT)) AS missed FROM (
        SELECT s.sku, s.out_from, s.out_to, s.days_out,
               CAST(coalesce(sum(f.quantity) FILTER (WHERE f.order_date < s.out_from), 0) AS BIGINT) AS units_before,
               CAST(coalesce(sum(f.quantity) FILTER (WHERE f.order_date >= s.out_from), 0) AS BIGINT) AS units_during,
               CAST(coalesce(sum(f.line_gross) FILTER (WHERE f.order_date < s.out_from), 0) * 100 AS HUGEINT) AS cents
        FROM (
            SELECT sku, min(snapshot_date) AS out_from, max(snapshot_date) AS out_to, CAST(count(*) AS BIGINT) AS days_out FROM (
                SELECT sku, snapshot_date, snapshot_date - CAST(row_number() OVER (PARTITION BY sku ORDER BY snapshot_date) AS INTEGER) AS spell
                FROM fct_inventory_snapshot WHERE on_hand_units <= 0
            ) GROUP BY sku, spell
        ) s
        LEFT JOIN fct_orders f ON f.sku = s.sku AND f.order_date BETWEEN s.out_from - 28 AND s.out_to
        GROUP BY s.sku, s.out_from, s.out_to, s.days_out
    )
)
