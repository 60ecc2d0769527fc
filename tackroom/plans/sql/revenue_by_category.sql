SELECT category, CAST(round(sum(line_gross), 0) AS DECIMAL(18,0)) AS revenue
FROM fct_orders GROUP BY category ORDER BY revenue DESC, category ASC
