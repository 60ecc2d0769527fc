-- Clean tables, dimensions and facts over the raw tables, as common table expressions.
p_parsed AS (
    SELECT trim(sku, ' ') AS sku, category, product_line, title, color, size,
           CASE WHEN regexp_full_match(msrp, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(msrp AS DECIMAL(18,4)) END AS msrp,
           CASE WHEN regexp_full_match(unit_cost, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(unit_cost AS DECIMAL(18,4)) END AS unit_cost,
           _extracted_at, _source
    FROM products
),
clean_products AS (
    SELECT sku, category, product_line, title, color, size, msrp, unit_cost, _extracted_at, _source
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sku ORDER BY category NULLS LAST, product_line NULLS LAST,
               title NULLS LAST, color NULLS LAST, size NULLS LAST, msrp NULLS LAST, unit_cost NULLS LAST,
               _extracted_at NULLS LAST, _source NULLS LAST) AS rn
        FROM p_parsed WHERE sku IS NOT NULL AND msrp > 0
    ) WHERE rn = 1
),
o_parsed AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(order_ts, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_ts,
           lower(trim(channel, ' ')) AS channel, trim(customer_state, ' ') AS customer_state, ship_country,
           _extracted_at, _source
    FROM order_headers
),
clean_orders AS (
    SELECT order_id, order_ts, channel, customer_state, ship_country, _extracted_at, _source
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_ts NULLS LAST, channel NULLS LAST,
               customer_state NULLS LAST, ship_country NULLS LAST, _extracted_at NULLS LAST, _source NULLS LAST) AS rn
        FROM o_parsed WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    ) WHERE rn = 1
),
i_parsed AS (
    SELECT order_id, trim(sku, ' ') AS sku,
           TRY_CAST(trunc(TRY_CAST(quantity AS DECIMAL(38,10))) AS INTEGER) AS quantity,
           TRY_CAST(regexp_replace(unit_price, '[^0-9.]', '', 'g') AS DECIMAL(18,4)) AS unit_price,
           TRY_CAST(discount_pct AS DECIMAL(6,4)) AS discount_pct, _extracted_at, _source
    FROM order_items
),
clean_order_items AS (
    SELECT order_id, sku, quantity, unit_price, discount_pct,
           CAST(round(quantity * unit_price, 2) AS DECIMAL(18,2)) AS line_gross, _extracted_at, _source
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, sku, quantity, unit_price ORDER BY discount_pct NULLS LAST,
               _extracted_at NULLS LAST, _source NULLS LAST) AS rn
        FROM i_parsed WHERE sku IS NOT NULL AND quantity > 0 AND unit_price > 0
    ) WHERE rn = 1
),
v_parsed AS (
    SELECT CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) END AS snapshot_date,
           trim(sku, ' ') AS sku,
           TRY_CAST(trunc(TRY_CAST(on_hand_units AS DECIMAL(38,10))) AS INTEGER) AS on_hand_units,
           TRY_CAST(trunc(TRY_CAST(reorder_point AS DECIMAL(38,10))) AS INTEGER) AS reorder_point,
           _extracted_at, _source
    FROM inventory_snapshots
),
clean_inventory AS (
    SELECT snapshot_date, sku, on_hand_units, reorder_point, _extracted_at, _source
    FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_date, sku ORDER BY on_hand_units NULLS LAST,
               reorder_point NULLS LAST, _extracted_at NULLS LAST, _source NULLS LAST) AS rn
        FROM v_parsed WHERE snapshot_date IS NOT NULL AND sku IS NOT NULL
    ) WHERE rn = 1
),
dim_product AS (
    SELECT sku, category, product_line, title, color, size, msrp, unit_cost,
           CAST(CASE WHEN unit_cost IS NOT NULL AND msrp <> 0 THEN
               CAST(sign(msrp - unit_cost) * ((2 * abs(CAST((msrp - unit_cost) * 10000 AS HUGEINT)) * 10000
                    + CAST(msrp * 10000 AS HUGEINT)) // (2 * CAST(msrp * 10000 AS HUGEINT))) AS DECIMAL(18,0))
               * CAST(0.0001 AS DECIMAL(5,4)) END AS DECIMAL(10,4)) AS gross_margin
    FROM clean_products
),
dim_channel AS (
    SELECT * FROM (VALUES
        ('amazon', CAST(0.150 AS DECIMAL(6,4)), 'retail'),
        ('walmart', CAST(0.120 AS DECIMAL(6,4)), 'retail'),
        ('ebay', CAST(0.130 AS DECIMAL(6,4)), 'retail'),
        ('etsy', CAST(0.065 AS DECIMAL(6,4)), 'retail'),
        ('faire', CAST(0.150 AS DECIMAL(6,4)), 'wholesale')
    ) AS t(channel, fee_rate, channel_type)
),
dim_date AS (
    SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
           CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS day_of_week, strftime(d, '%Y-%m') AS year_month
    FROM (
        SELECT unnest(generate_series(min(CAST(order_ts AS DATE)), max(CAST(order_ts AS DATE)), INTERVAL 1 DAY)) AS d
        FROM clean_orders
    )
),
fct_orders AS (
    SELECT md5(i.order_id || '|' || i.sku || '|' || CAST(i.quantity AS VARCHAR) || '|'
               || regexp_replace(CAST(i.unit_price AS VARCHAR), '(\.[0-9]+?)0*$', '\1')) AS order_line_key,
           i.order_id, CAST(o.order_ts AS DATE) AS order_date, o.order_ts, o.channel, o.customer_state,
           i.sku, p.category, i.quantity, i.unit_price,
           CAST(coalesce(i.discount_pct, 0) AS DECIMAL(6,4)) AS discount_pct, i.line_gross,
           CAST(round(i.line_gross * c.fee_rate, 2) AS DECIMAL(18,2)) AS channel_fee,
           CAST(round(p.unit_cost * i.quantity, 2) AS DECIMAL(18,2)) AS line_cost,
           CAST(round(i.line_gross - i.line_gross * c.fee_rate - p.unit_cost * i.quantity, 2) AS DECIMAL(18,2)) AS line_net_margin
    FROM clean_order_items i
    JOIN clean_orders o ON i.order_id = o.order_id
    JOIN dim_product p ON i.sku = p.sku
    JOIN dim_channel c ON o.channel = c.channel
),
fct_inventory_snapshot AS (
    SELECT v.snapshot_date, v.sku, p.category, v.on_hand_units, v.reorder_point,
           coalesce(v.on_hand_units <= v.reorder_point, false) AS below_reorder_point
    FROM clean_inventory v JOIN dim_product p ON v.sku = p.sku
),
trailing_sales AS (
    SELECT f.sku, a.anchor_date,
           CAST(sum(CASE WHEN f.order_date > a.anchor_date - 7 THEN f.quantity ELSE 0 END) AS BIGINT) AS units_7d,
           CAST(sum(CASE WHEN f.order_date > a.anchor_date - 28 THEN f.quantity ELSE 0 END) AS BIGINT) AS units_28d,
           CAST(sum(f.quantity) AS BIGINT) AS units_lifetime,
           CAST(round(sum(f.line_net_margin), 2) AS DECIMAL(18,2)) AS net_margin_lifetime
    FROM fct_orders f CROSS JOIN (SELECT max(order_date) AS anchor_date FROM fct_orders) a
    GROUP BY f.sku, a.anchor_date
),
latest_inventory AS (
    SELECT sku, snapshot_date, on_hand_units, reorder_point, below_reorder_point
    FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY snapshot_date DESC) AS rn FROM fct_inventory_snapshot)
    WHERE rn = 1
),
velocity_base AS (
    SELECT p.sku, p.category, p.title, p.msrp,
           coalesce(s.units_7d, 0) AS units_7d, coalesce(s.units_28d, 0) AS units_28d,
           coalesce(s.units_lifetime, 0) AS units_lifetime,
           CAST(coalesce(s.net_margin_lifetime, 0) AS DECIMAL(18,2)) AS net_margin_lifetime,
           l.on_hand_units, l.reorder_point
    FROM dim_product p
    LEFT JOIN trailing_sales s ON p.sku = s.sku
    LEFT JOIN latest_inventory l ON p.sku = l.sku
),
mart_sku_velocity AS (
    SELECT sku, category, title, msrp, CAST(units_7d AS BIGINT) AS units_7d, CAST(units_28d AS BIGINT) AS units_28d,
           CAST(units_lifetime AS BIGINT) AS units_lifetime, net_margin_lifetime,
           CAST(CAST((2 * CAST(units_28d AS HUGEINT) * 1000 + 28) // 56 AS DECIMAL(18,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(10,3)) AS avg_daily_velocity_28d,
           on_hand_units, reorder_point,
           CAST(CASE WHEN units_28d > 0 AND on_hand_units IS NOT NULL THEN
               CAST(sign(on_hand_units) * ((2 * abs(CAST(on_hand_units AS HUGEINT) * 28) * 10 + units_28d) // (2 * CAST(units_28d AS HUGEINT))) AS DECIMAL(18,0))
               * CAST(0.1 AS DECIMAL(2,1)) END AS DECIMAL(12,1)) AS days_of_cover,
           CASE WHEN units_28d = 0 THEN 'no_recent_sales'
                WHEN CAST(on_hand_units AS BIGINT) * 28 < 21 * units_28d THEN 'reorder_now'
                WHEN CAST(on_hand_units AS BIGINT) * 28 < 42 * units_28d THEN 'watch'
                ELSE 'healthy' END AS stockout_risk
    FROM velocity_base
),
channel_sums AS (
    SELECT channel, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
           sum(line_gross) AS g, sum(channel_fee) AS f, sum(line_cost) AS c, sum(line_net_margin) AS m
    FROM fct_orders GROUP BY channel
),
mart_channel_performance AS (
    SELECT channel, orders, units,
           CAST(round(g, 2) AS DECIMAL(18,2)) AS gross_revenue, CAST(round(f, 2) AS DECIMAL(18,2)) AS marketplace_fees,
           CAST(round(c, 2) AS DECIMAL(18,2)) AS cogs, CAST(round(m, 2) AS DECIMAL(18,2)) AS net_margin,
           CAST(CASE WHEN g <> 0 THEN
               CAST(sign(m) * sign(g) * ((2 * abs(CAST(m * 100 AS HUGEINT)) * 100 * 10 + abs(CAST(g * 100 AS HUGEINT)))
                    // (2 * abs(CAST(g * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.1 AS DECIMAL(2,1)) END AS DECIMAL(6,1)) AS net_margin_pct
    FROM channel_sums
),
catalog_checks AS (
    SELECT k, expectation, CAST(violations AS BIGINT) AS violations, severity FROM (
        SELECT 1 AS k, 'dim_product row count >= 100' AS expectation,
               CASE WHEN (SELECT count(*) FROM dim_product) >= 100 THEN 0 ELSE 1 END AS violations, 'error' AS severity
        UNION ALL SELECT 2, 'dim_product.sku not null', (SELECT count(*) FROM dim_product WHERE sku IS NULL), 'error'
        UNION ALL SELECT 3, 'dim_product unique on (sku)',
               (SELECT count(*) FROM (SELECT sku FROM dim_product GROUP BY sku HAVING count(*) > 1)), 'error'
        UNION ALL SELECT 4, 'dim_product.msrp > 0', (SELECT count(*) FROM dim_product WHERE NOT coalesce(msrp > 0, false)), 'error'
        UNION ALL SELECT 5, 'dim_product.unit_cost > 0', (SELECT count(*) FROM dim_product WHERE NOT coalesce(unit_cost > 0, false)), 'error'
        UNION ALL SELECT 6, 'dim_product.category in set',
               (SELECT count(*) FROM dim_product WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM category_list)), 'error'
        UNION ALL SELECT 7, 'dim_product.gross_margin in [0.2, 0.8]',
               (SELECT count(*) FROM dim_product WHERE gross_margin IS NOT NULL AND NOT (gross_margin BETWEEN 0.2 AND 0.8)), 'warn'
    )
),
sales_checks AS (
    SELECT k, expectation, CAST(violations AS BIGINT) AS violations, severity FROM (
        SELECT 1 AS k, 'fct_orders row count >= 1000' AS expectation,
               CASE WHEN (SELECT count(*) FROM fct_orders) >= 1000 THEN 0 ELSE 1 END AS violations, 'error' AS severity
        UNION ALL SELECT 2, 'fct_orders.order_line_key not null', (SELECT count(*) FROM fct_orders WHERE order_line_key IS NULL), 'error'
        UNION ALL SELECT 3, 'fct_orders unique on (order_line_key)',
               (SELECT count(*) FROM (SELECT order_line_key FROM fct_orders GROUP BY order_line_key HAVING count(*) > 1)), 'error'
        UNION ALL SELECT 4, 'fct_orders.quantity > 0', (SELECT count(*) FROM fct_orders WHERE NOT coalesce(quantity > 0, false)), 'error'
        UNION ALL SELECT 5, 'fct_orders.unit_price > 0', (SELECT count(*) FROM fct_orders WHERE NOT coalesce(unit_price > 0, false)), 'error'
        UNION ALL SELECT 6, 'fct_orders.channel in set',
               (SELECT count(*) FROM fct_orders WHERE channel IS NOT NULL AND channel NOT IN ('amazon', 'walmart', 'ebay', 'etsy', 'faire')), 'error'
        UNION ALL SELECT 7, 'fct_orders.sku -> dim_product.sku',
               (SELECT count(*) FROM fct_orders f WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.sku = f.sku)), 'error'
    )
),
inventory_checks AS (
    SELECT k, expectation, CAST(violations AS BIGINT) AS violations, severity FROM (
        SELECT 1 AS k, 'fct_inventory_snapshot.snapshot_date not null' AS expectation,
               (SELECT count(*) FROM fct_inventory_snapshot WHERE snapshot_date IS NULL) AS violations, 'error' AS severity
        UNION ALL SELECT 2, 'fct_inventory_snapshot.on_hand_units in [0, 100000]',
               (SELECT count(*) FROM fct_inventory_snapshot WHERE on_hand_units IS NOT NULL AND NOT (on_hand_units BETWEEN 0 AND 100000)), 'error'
        UNION ALL SELECT 3, 'fct_inventory_snapshot.sku -> dim_product.sku',
               (SELECT count(*) FROM fct_inventory_snapshot v WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.sku = v.sku)), 'error'
    )
),
all_checks AS (
    SELECT 1 AS s, * FROM catalog_checks UNION ALL SELECT 2, * FROM sales_checks UNION ALL SELECT 3, * FROM inventory_checks
),
gate AS (
    SELECT count(*) FILTER (WHERE violations > 0 AND severity = 'error') = 0 AS passed,
           CAST(count(*) AS BIGINT) AS total,
           CAST(count(*) FILTER (WHERE violations > 0) AS BIGINT) AS failed,
           CAST(count(*) FILTER (WHERE violations > 0 AND severity = 'error') AS BIGINT) AS error_failures
    FROM all_checks
),
conformed_products AS (
    SELECT p.sku, p.category,
           CASE WHEN p.category IN (SELECT category FROM category_list) THEN p.category
                ELSE coalesce((SELECT min(c.category) FROM category_list c WHERE lower(trim(c.category, ' ')) = lower(trim(p.category, ' '))),
                              (SELECT min(c.category) FROM category_list c WHERE lower(trim(c.product_line, ' ')) = lower(trim(p.product_line, ' '))))
           END AS new_category,
           CASE WHEN p.category IN (SELECT category FROM category_list) THEN 'kept'
                WHEN lower(trim(p.category, ' ')) IN (SELECT lower(trim(category, ' ')) FROM category_list) THEN 'spelling'
                WHEN lower(trim(p.product_line, ' ')) IN (SELECT lower(trim(product_line, ' ')) FROM category_list) THEN 'line'
                ELSE 'none' END AS rule
    FROM dim_product p
),
