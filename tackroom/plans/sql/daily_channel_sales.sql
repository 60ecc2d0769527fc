SELECT d.date_day, c.channel,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders, CAST(count(f.order_id) AS BIGINT) AS lines,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(f.line_gross), 0) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(coalesce(sum(f.line_net_margin), 0) AS DECIMAL(18,2)) AS net_margin
FROM dim_date d CROSS JOIN dim_channel c
LEFT JOIN fct_orders f ON f.order_date = d.date_day AND f.channel = c.channel
GROUP BY d.date_day, c.channel
