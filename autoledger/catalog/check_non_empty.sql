-- Row count of every stored table.
SELECT table_name, rows, rows > 0 AS non_empty
FROM (
    SELECT 'shop_countries' AS table_name, count(*) AS rows FROM shop_countries
    UNION ALL SELECT 'shop_brands', count(*) FROM shop_brands
    UNION ALL SELECT 'shop_models', count(*) FROM shop_models
    UNION ALL SELECT 'shop_colors', count(*) FROM shop_colors
    UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
    UNION ALL SELECT 'shop_cars', count(*) FROM shop_cars
    UNION ALL SELECT 'shop_sales', count(*) FROM shop_sales
)
