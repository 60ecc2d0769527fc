SELECT order_date, channel, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_gross) AS DECIMAL(18,2)) AS gross_revenue
FROM fct_orders GROUP BY order_date, channel
