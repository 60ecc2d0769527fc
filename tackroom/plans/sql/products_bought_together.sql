SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_together, any_value(a.held) AS orders_a, any_value(b.held) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM fct_orders) / (CAST(any_value(a.held) AS DOUBLE) * any_value(b.held)) AS lift
FROM (SELECT order_id, sku, count(*) OVER (PARTITION BY sku) AS held FROM (SELECT DISTINCT order_id, sku FROM fct_orders)) a
JOIN (SELECT order_id, sku, count(*) OVER (PARTITION BY sku) AS held FROM (SELECT DISTINCT order_id, sku FROM fct_orders)) b
  ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku
