-- NULL and blank counts of every raw column.
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows, 0 AS blank_rows,
       CAST(CAST((20000 * count(*) FILTER (WHERE id IS NULL) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS null_pct
FROM raw_car_sales
UNION ALL
SELECT 'auto' AS column_name, count(*) FILTER (WHERE auto IS NULL) AS null_rows, count(*) FILTER (WHERE trim(auto, ' ') = '') AS blank_rows,
       CAST(CAST((20000 * count(*) FILTER (WHERE auto IS NULL) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS null_pct
FROM raw_car_sales
UNION ALL
SELECT 'gasoline_consumption' AS column_name, count(*) FILTER (WHERE gasoline_consumption IS NULL) AS null_rows, 0 AS blank_rows,
       CAST(CAST((20000 * count(*) FILTER (WHERE gasoline_consumption IS NULL) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS null_pct
FROM raw_car_sales
UNION ALL
SELECT 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS null_rows, 0 AS blank_rows,
       CAST(CAST((20000 * count(*) FILTER (WHERE price IS NULL) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS null_pct
FROM raw_car_sales
UNION ALL
SELECT 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS null_rows, 0 AS blank_rows,
       CAST(CAST((20000 * count(*) FILTER (WHERE order_date IS NULL) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS null_pct
FROM raw_car_sales
UNION ALL
SELECT 'person' AS column_name, count(*) FILTER (WHERE person IS NULL) AS null_rows, count(*) FILTER (WHERE trim(person, ' ') = '') AS blank_rows,
       CAST(CAST((20000 * count(*) FILTER (WHERE person IS NULL) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS null_pct
FROM raw_car_sales
UNION ALL
SELECT 'phone' AS column_name, count(*) FILTER (WHERE phone IS NULL) AS null_rows, count(*) FILTER (WHERE trim(phone, ' ') = '') AS blank_rows,
       CAST(CAST((20000 * count(*) FILTER (WHERE phone IS NULL) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS null_pct
FROM raw_car_sales
UNION ALL
SELECT 'discount' AS column_name, count(*) FILTER (WHERE discount IS NULL) AS null_rows, 0 AS blank_rows,
       CAST(CAST((20000 * count(*) FILTER (WHERE discount IS NULL) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS null_pct
FROM raw_car_sales
UNION ALL
SELECT 'brand_origin' AS column_name, count(*) FILTER (WHERE brand_origin IS NULL) AS null_rows, count(*) FILTER (WHERE trim(brand_origin, ' ') = '') AS blank_rows,
       CAST(CAST((20000 * count(*) FILTER (WHERE brand_origin IS NULL) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS null_pct
FROM raw_car_sales
