-- Every id of the stored warehouse that a repair removes or changes, with the first reason that applies.
WITH countries AS (
    SELECT id, CASE WHEN id IS NULL OR name IS NULL THEN 'value'
                    WHEN id > min(id) OVER (PARTITION BY name) THEN 'name' END AS reason
    FROM shop_countries
), colors AS (
    SELECT id, CASE WHEN id IS NULL OR name IS NULL THEN 'value'
                    WHEN id > min(id) OVER (PARTITION BY name) THEN 'name' END AS reason
    FROM shop_colors
), brands AS (
    SELECT id, CASE WHEN id IS NULL OR name IS NULL THEN 'value'
                    WHEN id > min(id) OVER (PARTITION BY name) THEN 'name'
                    WHEN country_id IS NOT NULL AND country_id NOT IN (SELECT id FROM countries WHERE reason IS NULL)
                    THEN 'link_cleared' END AS reason
    FROM shop_brands
), models AS (
    SELECT id, CASE WHEN id IS NULL OR brand_id IS NULL OR name IS NULL OR gasoline_consumption <= 0 THEN 'value'
                    WHEN brand_id NOT IN (SELECT id FROM brands WHERE reason IS NULL OR reason = 'link_cleared')
                    THEN 'parent' END AS reason
    FROM shop_models
), customers AS (
    SELECT id, CASE WHEN id IS NULL OR full_name IS NULL THEN 'value' END AS reason FROM shop_customers
), cars AS (
    SELECT id, CASE WHEN id IS NULL OR model_id IS NULL OR color_id IS NULL THEN 'value'
                    WHEN model_id NOT IN (SELECT id FROM models WHERE reason IS NULL)
                      OR color_id NOT IN (SELECT id FROM colors WHERE reason IS NULL) THEN 'parent' END AS reason
    FROM shop_cars
), sales AS (
    SELECT id, CASE WHEN id IS NULL OR car_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR base_price IS NULL
                      OR final_price IS NULL OR base_price <= 0 OR final_price <= 0 OR discount NOT BETWEEN 0 AND 100 THEN 'value'
                    WHEN car_id NOT IN (SELECT id FROM cars WHERE reason IS NULL)
                      OR customer_id NOT IN (SELECT id FROM customers WHERE reason IS NULL) THEN 'parent' END AS reason
    FROM shop_sales
), judged AS (
    SELECT 'shop_countries' AS table_name, * FROM countries UNION ALL SELECT 'shop_colors', * FROM colors
    UNION ALL SELECT 'shop_brands', * FROM brands UNION ALL SELECT 'shop_models', * FROM models
    UNION ALL SELECT 'shop_customers', * FROM customers UNION ALL SELECT 'shop_cars', * FROM cars
    UNION ALL SELECT 'shop_sales', * FROM sales
), affected AS (
    SELECT table_name, id, reason, CASE WHEN reason = 'link_cleared' THEN 0 ELSE 1 END AS removed FROM judged WHERE reason IS NOT NULL
    UNION ALL
    SELECT table_name, id, 'repeat', count(*) - 1 FROM judged
    WHERE reason IS NULL OR reason = 'link_cleared' GROUP BY table_name, id HAVING count(*) > 1
)
SELECT table_name, id, arg_min(reason, list_position(['value', 'name', 'parent', 'repeat', 'link_cleared'], reason)) AS reason,
       CAST(sum(removed) AS BIGINT) AS rows_removed
FROM affected GROUP BY table_name, id
