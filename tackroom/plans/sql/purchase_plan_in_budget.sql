SELECT supplier, sku, order_units, order_cost, return_on_cost, plan_rank, CAST(cumulative_cost AS DECIMAL(18,2)) AS cumulative_cost,
       cumulative_cost <= round(total / 2, 2) AND return_on_cost > 0 AS buy
FROM (
    SELECT *, row_number() OVER w AS plan_rank, sum(order_cost) OVER w AS cumulative_cost, CAST(sum(order_cost) OVER () AS DECIMAL(38,3)) AS total
    FROM (
        SELECT o.*, CAST(v.net_margin_lifetime * 10000 AS DOUBLE) / CAST(v.units_lifetime * p.unit_cost * 10000 AS DOUBLE) AS return_on_cost
        FROM (
            SELECT supplier, sku, lead AS lead_time_days, units_28d, on_hand_units, CAST(level - on_hand_units AS BIGINT) AS order_units,
                   CAST(round((level - on_hand_units) * unit_cost, 2) AS DECIMAL(18,2)) AS order_cost
            FROM (
                SELECT v.sku, t.supplier, coalesce(t.lead, 21) AS lead, v.units_28d, v.on_hand_units, p.unit_cost,
                       greatest(3 * greatest(5, (v.units_lifetime * coalesce(t.lead, 21)) // (SELECT greatest(count(*), 1) FROM dim_date)), 20) AS level
                FROM mart_sku_velocity v
                JOIN dim_product p ON p.sku = v.sku
                LEFT JOIN (
                    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY _extracted_at DESC, lead, supplier) AS rn
                    FROM (
                        SELECT trim(sku, ' ') AS sku, supplier, _extracted_at,
                               CASE WHEN regexp_full_match(lead_time_days, '[0-9]+') THEN TRY_CAST(lead_time_days AS INTEGER) END AS lead
                        FROM supplier_lead_times
                    ) WHERE sku IS NOT NULL AND supplier IS NOT NULL AND lead BETWEEN 1 AND 9999
                ) t ON t.sku = v.sku AND t.rn = 1
            )
            WHERE units_28d > 0 AND CAST(on_hand_units AS BIGINT) * 28 < lead * units_28d AND level > on_hand_units
        ) o JOIN mart_sku_velocity v ON v.sku = o.sku JOIN dim_product p ON p.sku = o.sku
        WHERE o.order_cost > 0
    ) WINDOW w AS (ORDER BY return_on_cost DESC, sku)
)
