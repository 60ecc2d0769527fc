SELECT year_month, category, CAST(units AS BIGINT) AS units, CAST(g AS DECIMAL(18,2)) AS gross_revenue,
       CAST(m AS DECIMAL(18,2)) AS net_margin,
       CAST(CASE WHEN g <> 0 THEN
           CAST(sign(m) * sign(g) * ((2 * abs(CAST(m * 100 AS HUGEINT)) * 100 * 10 + abs(CAST(g * 100 AS HUGEINT)))
                // (2 * abs(CAST(g * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.1 AS DECIMAL(2,1)) END AS DECIMAL(6,1)) AS net_margin_pct
FROM (
    SELECT strftime(order_date, '%Y-%m') AS year_month, category, sum(quantity) AS units,
           sum(line_gross) AS g, sum(line_net_margin) AS m
    FROM fct_orders GROUP BY ALL
)
