-- Cleans all rows delivered by each month's close again, month by month.
months AS (
    SELECT DISTINCT date_trunc('month', order_ts)::DATE AS month FROM o_parsed WHERE order_ts IS NOT NULL
),
closing AS (
    SELECT strftime(o.month, '%Y-%m') AS year_month, o.channel, count(DISTINCT o.order_id) AS orders,
           sum(CAST(round(i.quantity * i.unit_price, 2) AS DECIMAL(18,2))) AS revenue
    FROM (
        SELECT month, p.*, row_number() OVER (PARTITION BY month, order_id ORDER BY order_ts, channel NULLS LAST,
               customer_state NULLS LAST, ship_country NULLS LAST, _extracted_at, _source) AS rn
        FROM months JOIN o_parsed p ON CAST(left(p._extracted_at, 10) AS DATE) <= month + INTERVAL 1 MONTH
        WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    ) o
    JOIN (
        SELECT DISTINCT month, order_id, sku, quantity, unit_price
        FROM months JOIN i_parsed p ON CAST(left(p._extracted_at, 10) AS DATE) <= month + INTERVAL 1 MONTH
        WHERE quantity > 0 AND unit_price > 0
    ) i ON i.month = o.month AND i.order_id = o.order_id
    JOIN dim_product d ON d.sku = i.sku
    JOIN dim_channel c ON c.channel = o.channel
    WHERE o.rn = 1 AND date_trunc('month', o.order_ts) = o.month
    GROUP BY ALL
),
final AS (
    SELECT strftime(order_date, '%Y-%m') AS year_month, channel, count(DISTINCT order_id) AS orders, sum(line_gross) AS revenue
    FROM fct_orders GROUP BY ALL
)
SELECT coalesce(f.year_month, c.year_month), coalesce(f.channel, c.channel), coalesce(c.orders, 0), coalesce(f.orders, 0),
       coalesce(c.revenue, 0), coalesce(f.revenue, 0), coalesce(f.revenue, 0) - coalesce(c.revenue, 0)
FROM final f FULL JOIN closing c ON f.year_month = c.year_month AND f.channel = c.channel
