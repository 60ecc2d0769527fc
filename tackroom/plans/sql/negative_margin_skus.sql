SELECT sku, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_gross) AS DECIMAL(18,2)) AS gross_revenue, CAST(sum(line_net_margin) AS DECIMAL(18,2)) AS net_margin
FROM fct_orders GROUP BY sku HAVING sum(line_net_margin) < 0 ORDER BY net_margin ASC, sku ASC
