-- Parent rows still referred to, with the number of referring child rows.
SELECT 'shop_models' AS table_name, p.id, count(*) AS referencing_rows
FROM shop_models p JOIN shop_cars c ON c.model_id = p.id GROUP BY p.id
UNION ALL SELECT 'shop_colors', p.id, count(*)
FROM shop_colors p JOIN shop_cars c ON c.color_id = p.id GROUP BY p.id
UNION ALL SELECT 'shop_cars', p.id, count(*)
FROM shop_cars p JOIN shop_sales s ON s.car_id = p.id GROUP BY p.id
UNION ALL SELECT 'shop_customers', p.id, count(*)
FROM shop_customers p JOIN shop_sales s ON s.customer_id = p.id GROUP BY p.id
