SELECT sku, revenue, revenue_rank,
       CASE WHEN total > 0 THEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total <= 0 OR revenue <= 0 THEN 'C'
            WHEN (cum - revenue) * 100 < total * 80 THEN 'A'
            WHEN (cum - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT sku, revenue,
           CAST(row_number() OVER (ORDER BY revenue DESC, sku ASC) AS BIGINT) AS revenue_rank,
           sum(revenue) OVER (ORDER BY revenue DESC, sku ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(revenue) OVER () AS total
    FROM (
        SELECT p.sku, CAST(coalesce(sum(f.line_gross), 0) AS DECIMAL(18,2)) AS revenue
        FROM dim_product p LEFT JOIN fct_orders f ON p.sku = f.sku GROUP BY p.sku
    )
)
