SELECT CAST(row_number() OVER (ORDER BY t.units_28d DESC, t.sku ASC) AS INTEGER) AS sales_rank, t.sku, p.category, t.units_28d
FROM (SELECT sku, units_28d FROM trailing_sales WHERE units_28d > 0 ORDER BY units_28d DESC, sku ASC LIMIT 20) t
LEFT JOIN dim_product p ON t.sku = p.sku
ORDER BY sales_rank
