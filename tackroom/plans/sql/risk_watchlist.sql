SELECT sku, category, title, units_7d, units_28d, avg_daily_velocity_28d, on_hand_units, days_of_cover, stockout_risk
FROM mart_sku_velocity WHERE stockout_risk IN ('reorder_now', 'watch') ORDER BY units_28d DESC, sku ASC
