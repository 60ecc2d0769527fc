SELECT n.sku, n.category, n.new_category, c.department, n.rule
FROM conformed_products n LEFT JOIN category_list c ON c.category = n.new_category
