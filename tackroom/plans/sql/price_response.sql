SELECT sku, CAST(sum(n) AS BIGINT) AS observations,
       CAST(round(sum(sxy) / nullif(sum(sxx), 0), 4) AS DECIMAL(18,4)) AS response,
       CASE WHEN sum(n) - count(*) > 1 THEN
           CAST(round(sqrt(greatest(0, sum(syy) - sum(sxy) ** 2 / nullif(sum(sxx), 0)) / (sum(n) - count(*) - 1) / nullif(sum(sxx), 0)), 4) AS DECIMAL(18,4))
       END AS standard_error
FROM (
    SELECT sku, channel, count(*) AS n, regr_syy(q, p) AS syy,
           CASE WHEN min(price) < max(price) THEN regr_sxx(q, p) ELSE 0 END AS sxx,
           CASE WHEN min(price) < max(price) THEN regr_sxy(q, p) ELSE 0 END AS sxy
    FROM (
        SELECT f.sku, f.channel, ln(sum(f.quantity)) AS q, CAST(sum(f.quantity * f.unit_price) * 10000 AS DOUBLE) / sum(f.quantity) AS price, ln(price) AS p
        FROM fct_orders f JOIN dim_product d ON d.sku = f.sku
        WHERE f.unit_price BETWEEN d.msrp / 10 AND d.msrp * 10
        GROUP BY f.sku, f.channel, date_trunc('week', f.order_date)
    ) GROUP BY sku, channel
) GROUP BY sku
