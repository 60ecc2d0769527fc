SELECT sku, method, periods, mean_abs_error, row_number() OVER (PARTITION BY sku ORDER BY mean_abs_error, method) = 1 AS best
FROM (
    SELECT sku, unnest(['last', 'mean', 'smoothed']) AS method, CAST(len(u) - 1 AS BIGINT) AS periods,
           CAST(round(round(unnest([
               list_sum([abs(u[i] - u[i - 1]) for i in range(2, len(u) + 1)]),
               list_sum([abs(u[i] - list_avg(u[1:i - 1])) for i in range(2, len(u) + 1)]),
               list_sum([abs(u[i] - list_reduce(u[1:i - 1], lambda level, x: (level + x) / 2)) for i in range(2, len(u) + 1)])
           ]) / (len(u) - 1), 9), 3) AS DECIMAL(18,3)) AS mean_abs_error
    FROM (
        SELECT s.sku, list(CAST(coalesce(f.units, 0) AS DOUBLE) ORDER BY k.age DESC) AS u
        FROM (
            SELECT sku, max((b.hi - order_date) // 28) AS oldest, any_value((b.hi - b.lo + 1) // 28) AS whole
            FROM fct_orders, (SELECT min(order_date) AS lo, max(order_date) AS hi FROM fct_orders) b
            WHERE (b.hi - order_date) // 28 < (b.hi - b.lo + 1) // 28
            GROUP BY sku
        ) s
        JOIN (SELECT unnest(range(0, 1000)) AS age) k ON k.age <= s.oldest
        LEFT JOIN (
            SELECT sku, (hi - order_date) // 28 AS age, sum(quantity) AS units
            FROM fct_orders, (SELECT max(order_date) AS hi FROM fct_orders) GROUP BY ALL
        ) f ON f.sku = s.sku AND f.age = k.age
        GROUP BY s.sku HAVING count(*) > 1
    )
)
