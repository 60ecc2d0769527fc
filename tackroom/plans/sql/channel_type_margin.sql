SELECT channel_type, orders, CAST(g AS DECIMAL(18,2)) AS gross_revenue, CAST(f AS DECIMAL(18,2)) AS marketplace_fees,
       CAST(c AS DECIMAL(18,2)) AS cogs, CAST(m AS DECIMAL(18,2)) AS net_margin,
       CAST(CASE WHEN g <> 0 THEN
           CAST(sign(m) * sign(g) * ((2 * abs(CAST(m * 100 AS HUGEINT)) * 100 * 10 + abs(CAST(g * 100 AS HUGEINT)))
                // (2 * abs(CAST(g * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.1 AS DECIMAL(2,1)) END AS DECIMAL(6,1)) AS net_margin_pct
FROM (
    SELECT d.channel_type, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders, sum(f.line_gross) AS g,
           sum(f.channel_fee) AS f, sum(f.line_cost) AS c, sum(f.line_net_margin) AS m
    FROM fct_orders f JOIN dim_channel d ON f.channel = d.channel GROUP BY d.channel_type
)
