-- Per buyer name, one 'brand model' item per sale, sorted by code point.
SELECT p.full_name AS person,
       string_agg(b.name || ' ' || m.name, ', ' ORDER BY b.name || ' ' || m.name) AS cars
FROM shop_sales s
JOIN shop_customers p ON s.customer_id = p.id
JOIN shop_cars c ON s.car_id = c.id
JOIN shop_models m ON c.model_id = m.id
JOIN shop_brands b ON m.brand_id = b.id
GROUP BY p.full_name
ORDER BY person
