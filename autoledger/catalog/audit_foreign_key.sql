-- Child rows whose non-NULL key matches no parent id.
SELECT 'shop_brands.country_id' AS fk, id AS child_id, country_id AS missing_id
FROM shop_brands WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT id FROM shop_countries WHERE id IS NOT NULL)
UNION ALL SELECT 'shop_models.brand_id', id, brand_id
FROM shop_models WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT id FROM shop_brands WHERE id IS NOT NULL)
UNION ALL SELECT 'shop_cars.model_id', id, model_id
FROM shop_cars WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT id FROM shop_models WHERE id IS NOT NULL)
UNION ALL SELECT 'shop_cars.color_id', id, color_id
FROM shop_cars WHERE color_id IS NOT NULL AND color_id NOT IN (SELECT id FROM shop_colors WHERE id IS NOT NULL)
UNION ALL SELECT 'shop_sales.car_id', id, car_id
FROM shop_sales WHERE car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM shop_cars WHERE id IS NOT NULL)
UNION ALL SELECT 'shop_sales.customer_id', id, customer_id
FROM shop_sales WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customers WHERE id IS NOT NULL)
