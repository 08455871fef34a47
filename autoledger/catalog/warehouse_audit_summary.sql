-- Violation count of each of the 40 declared rules.
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM (
    SELECT 'not_null:shop_countries.id' AS check_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM shop_countries
    UNION ALL SELECT 'not_null:shop_countries.name' AS check_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM shop_countries
    UNION ALL SELECT 'not_null:shop_brands.id' AS check_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM shop_brands
    UNION ALL SELECT 'not_null:shop_brands.name' AS check_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM shop_brands
    UNION ALL SELECT 'not_null:shop_models.id' AS check_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM shop_models
    UNION ALL SELECT 'not_null:shop_models.brand_id' AS check_name, count(*) FILTER (WHERE brand_id IS NULL) AS violations FROM shop_models
    UNION ALL SELECT 'not_null:shop_models.name' AS check_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM shop_models
    UNION ALL SELECT 'not_null:shop_colors.id' AS check_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM shop_colors
    UNION ALL SELECT 'not_null:shop_colors.name' AS check_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM shop_colors
    UNION ALL SELECT 'not_null:shop_customers.id' AS check_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM shop_customers
    UNION ALL SELECT 'not_null:shop_customers.full_name' AS check_name, count(*) FILTER (WHERE full_name IS NULL) AS violations FROM shop_customers
    UNION ALL SELECT 'not_null:shop_cars.id' AS check_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM shop_cars
    UNION ALL SELECT 'not_null:shop_cars.model_id' AS check_name, count(*) FILTER (WHERE model_id IS NULL) AS violations FROM shop_cars
    UNION ALL SELECT 'not_null:shop_cars.color_id' AS check_name, count(*) FILTER (WHERE color_id IS NULL) AS violations FROM shop_cars
    UNION ALL SELECT 'not_null:shop_sales.id' AS check_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM shop_sales
    UNION ALL SELECT 'not_null:shop_sales.car_id' AS check_name, count(*) FILTER (WHERE car_id IS NULL) AS violations FROM shop_sales
    UNION ALL SELECT 'not_null:shop_sales.customer_id' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM shop_sales
    UNION ALL SELECT 'not_null:shop_sales.order_date' AS check_name, count(*) FILTER (WHERE order_date IS NULL) AS violations FROM shop_sales
    UNION ALL SELECT 'not_null:shop_sales.base_price' AS check_name, count(*) FILTER (WHERE base_price IS NULL) AS violations FROM shop_sales
    UNION ALL SELECT 'not_null:shop_sales.final_price' AS check_name, count(*) FILTER (WHERE final_price IS NULL) AS violations FROM shop_sales
    UNION ALL SELECT 'unique:shop_countries.id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shop_countries WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'unique:shop_brands.id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shop_brands WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'unique:shop_models.id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shop_models WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'unique:shop_colors.id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shop_colors WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'unique:shop_customers.id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shop_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'unique:shop_cars.id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shop_cars WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'unique:shop_sales.id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shop_sales WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'unique:shop_countries.name', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shop_countries WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
    UNION ALL SELECT 'unique:shop_brands.name', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shop_brands WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
    UNION ALL SELECT 'unique:shop_colors.name', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shop_colors WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
    UNION ALL SELECT 'models_consumption_positive', count(*) FILTER (WHERE gasoline_consumption <= 0) FROM shop_models
    UNION ALL SELECT 'sales_base_price_positive', count(*) FILTER (WHERE base_price <= 0) FROM shop_sales
    UNION ALL SELECT 'sales_discount_range', count(*) FILTER (WHERE discount < 0 OR discount > 100) FROM shop_sales
    UNION ALL SELECT 'sales_final_price_positive', count(*) FILTER (WHERE final_price <= 0) FROM shop_sales
    UNION ALL SELECT 'fk:shop_brands.country_id', count(*) FROM shop_brands WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT id FROM shop_countries WHERE id IS NOT NULL)
    UNION ALL SELECT 'fk:shop_models.brand_id', count(*) FROM shop_models WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT id FROM shop_brands WHERE id IS NOT NULL)
    UNION ALL SELECT 'fk:shop_cars.model_id', count(*) FROM shop_cars WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT id FROM shop_models WHERE id IS NOT NULL)
    UNION ALL SELECT 'fk:shop_cars.color_id', count(*) FROM shop_cars WHERE color_id IS NOT NULL AND color_id NOT IN (SELECT id FROM shop_colors WHERE id IS NOT NULL)
    UNION ALL SELECT 'fk:shop_sales.car_id', count(*) FROM shop_sales WHERE car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM shop_cars WHERE id IS NOT NULL)
    UNION ALL SELECT 'fk:shop_sales.customer_id', count(*) FROM shop_sales WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customers WHERE id IS NOT NULL)
)
