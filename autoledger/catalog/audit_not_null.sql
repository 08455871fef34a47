-- NULL rows of every required column.
SELECT 'shop_countries' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM shop_countries
UNION ALL SELECT 'shop_countries', 'name', count(*) FILTER (WHERE name IS NULL) FROM shop_countries
UNION ALL SELECT 'shop_brands', 'id', count(*) FILTER (WHERE id IS NULL) FROM shop_brands
UNION ALL SELECT 'shop_brands', 'name', count(*) FILTER (WHERE name IS NULL) FROM shop_brands
UNION ALL SELECT 'shop_models', 'id', count(*) FILTER (WHERE id IS NULL) FROM shop_models
UNION ALL SELECT 'shop_models', 'brand_id', count(*) FILTER (WHERE brand_id IS NULL) FROM shop_models
UNION ALL SELECT 'shop_models', 'name', count(*) FILTER (WHERE name IS NULL) FROM shop_models
UNION ALL SELECT 'shop_colors', 'id', count(*) FILTER (WHERE id IS NULL) FROM shop_colors
UNION ALL SELECT 'shop_colors', 'name', count(*) FILTER (WHERE name IS NULL) FROM shop_colors
UNION ALL SELECT 'shop_customers', 'id', count(*) FILTER (WHERE id IS NULL) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM shop_customers
UNION ALL SELECT 'shop_cars', 'id', count(*) FILTER (WHERE id IS NULL) FROM shop_cars
UNION ALL SELECT 'shop_cars', 'model_id', count(*) FILTER (WHERE model_id IS NULL) FROM shop_cars
UNION ALL SELECT 'shop_cars', 'color_id', count(*) FILTER (WHERE color_id IS NULL) FROM shop_cars
UNION ALL SELECT 'shop_sales', 'id', count(*) FILTER (WHERE id IS NULL) FROM shop_sales
UNION ALL SELECT 'shop_sales', 'car_id', count(*) FILTER (WHERE car_id IS NULL) FROM shop_sales
UNION ALL SELECT 'shop_sales', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_sales
UNION ALL SELECT 'shop_sales', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM shop_sales
UNION ALL SELECT 'shop_sales', 'base_price', count(*) FILTER (WHERE base_price IS NULL) FROM shop_sales
UNION ALL SELECT 'shop_sales', 'final_price', count(*) FILTER (WHERE final_price IS NULL) FROM shop_sales
