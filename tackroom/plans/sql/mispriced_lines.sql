SELECT f.order_id, f.sku, f.quantity, f.unit_price, f.order_date, f.channel, p.msrp, f.line_gross,
       CAST(round(f.quantity * p.msrp, 2) AS DECIMAL(18,2)) AS expected_gross
FROM fct_orders f JOIN dim_product p ON p.sku = f.sku
WHERE f.unit_price > 10 * p.msrp OR 10 * f.unit_price < p.msrp
