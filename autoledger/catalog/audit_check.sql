-- Rows that break a value-range rule, one row per row and rule.
SELECT 'models_consumption_positive' AS rule, 'shop_models' AS table_name, id
FROM shop_models WHERE gasoline_consumption <= 0
UNION ALL SELECT 'sales_base_price_positive', 'shop_sales', id FROM shop_sales WHERE base_price <= 0
UNION ALL SELECT 'sales_discount_range', 'shop_sales', id FROM shop_sales WHERE discount < 0 OR discount > 100
UNION ALL SELECT 'sales_final_price_positive', 'shop_sales', id FROM shop_sales WHERE final_price <= 0
