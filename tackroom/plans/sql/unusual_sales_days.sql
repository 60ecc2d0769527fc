SELECT sku, date_day, CAST(units AS BIGINT) AS units, usual_units, spread
FROM (
    SELECT *, median(abs(units - usual_units)) OVER (PARTITION BY sku, day_of_week) AS spread
    FROM (
        SELECT *, CAST(median(units) OVER (PARTITION BY sku, day_of_week) AS DOUBLE) AS usual_units
        FROM (
            SELECT s.sku, d.date_day, d.day_of_week, coalesce(f.units, 0) AS units
            FROM (SELECT DISTINCT sku FROM fct_orders) s CROSS JOIN dim_date d
            LEFT JOIN (SELECT sku, order_date, sum(quantity) AS units FROM fct_orders GROUP BY sku, order_date) f
                ON f.sku = s.sku AND f.order_date = d.date_day
        )
    )
)
WHERE abs(units - usual_units) > 10 * greatest(spread, 1)
