SELECT order_id, sku, quantity, unit_price, discount_pct, line_gross, _extracted_at, _source FROM clean_order_items
