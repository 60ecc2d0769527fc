SELECT customer_state, channel, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_gross) AS DECIMAL(18,2)) AS gross_revenue
FROM fct_orders GROUP BY customer_state, channel
