SELECT a.sku AS sku_a, b.sku AS sku_b, a.title AS title_a, b.title AS title_b,
       len(list_intersect(a.words, b.words)) / len(list_distinct(list_concat(a.words, b.words))) AS similarity
FROM (SELECT sku, title, list_distinct(list_transform(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words FROM dim_product) a
JOIN (SELECT sku, title, list_distinct(list_transform(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words FROM dim_product) b
    ON a.sku < b.sku AND len(a.words) > 0
    AND 5 * len(list_intersect(a.words, b.words)) >= 4 * len(list_distinct(list_concat(a.words, b.words)))
