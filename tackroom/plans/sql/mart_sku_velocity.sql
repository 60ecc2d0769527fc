SELECT * FROM mart_sku_velocity
