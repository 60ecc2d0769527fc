SELECT CASE grouping(department, category, sku) WHEN 0 THEN 'product' WHEN 1 THEN 'category' WHEN 3 THEN 'department' ELSE 'total' END AS level,
       department, category, sku, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_gross) AS DECIMAL(18,2)) AS gross_revenue, CAST(sum(line_net_margin) AS DECIMAL(18,2)) AS net_margin,
       CAST(sign(sum(line_net_margin)) * ((2000 * abs(CAST(sum(line_net_margin) * 100 AS HUGEINT)) + CAST(sum(line_gross) * 100 AS HUGEINT))
           // nullif(2 * CAST(sum(line_gross) * 100 AS HUGEINT), 0)) * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(6,1)) AS net_margin_pct
FROM (
    SELECT f.order_id, f.sku, f.quantity, f.line_gross, f.line_net_margin,
           coalesce(n.new_category, 'unassigned') AS category, coalesce(c.department, 'unassigned') AS department
    FROM fct_orders f
    JOIN conformed_products n ON n.sku = f.sku
    LEFT JOIN category_list c ON c.category = n.new_category
)
GROUP BY GROUPING SETS ((), (department), (department, category), (department, category, sku))
HAVING count(*) > 0
