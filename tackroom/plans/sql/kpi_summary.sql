SELECT (SELECT CAST(count(*) AS BIGINT) FROM dim_product) AS skus,
       (SELECT CAST(count(DISTINCT order_id) AS BIGINT) FROM fct_orders) AS orders,
       (SELECT CAST(round(sum(line_gross), 0) AS DECIMAL(18,0)) FROM fct_orders) AS gross_rev,
       (SELECT CAST(round(sum(line_net_margin), 0) AS DECIMAL(18,0)) FROM fct_orders) AS net_margin,
       (SELECT CAST(count(*) AS BIGINT) FROM mart_sku_velocity WHERE stockout_risk = 'reorder_now') AS reorder_now
