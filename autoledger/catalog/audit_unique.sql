-- Values repeated in a primary key or unique name column.
WITH checked AS (
    SELECT 'shop_countries' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value FROM shop_countries
    UNION ALL SELECT 'shop_brands', 'id', CAST(id AS VARCHAR) FROM shop_brands
    UNION ALL SELECT 'shop_models', 'id', CAST(id AS VARCHAR) FROM shop_models
    UNION ALL SELECT 'shop_colors', 'id', CAST(id AS VARCHAR) FROM shop_colors
    UNION ALL SELECT 'shop_customers', 'id', CAST(id AS VARCHAR) FROM shop_customers
    UNION ALL SELECT 'shop_cars', 'id', CAST(id AS VARCHAR) FROM shop_cars
    UNION ALL SELECT 'shop_sales', 'id', CAST(id AS VARCHAR) FROM shop_sales
    UNION ALL SELECT 'shop_countries', 'name', name FROM shop_countries
    UNION ALL SELECT 'shop_brands', 'name', name FROM shop_brands
    UNION ALL SELECT 'shop_colors', 'name', name FROM shop_colors
)
SELECT table_name, column_name, value, count(*) AS occurrences
FROM checked
WHERE value IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
