SELECT p.sku, CAST(coalesce(s.units, 0) AS BIGINT) AS units_lifetime, i.avg_on_hand,
       CASE WHEN i.avg_on_hand > 0 THEN coalesce(s.units, 0) / i.avg_on_hand END AS turnover
FROM dim_product p
LEFT JOIN (SELECT sku, sum(quantity) AS units FROM fct_orders GROUP BY sku) s ON p.sku = s.sku
LEFT JOIN (SELECT sku, avg(CAST(on_hand_units AS DOUBLE)) AS avg_on_hand FROM fct_inventory_snapshot GROUP BY sku) i ON p.sku = i.sku
