-- Per brand name: model rows and the share lacking consumption, rounded half away from zero.
SELECT b.name AS brand_name, count(*) AS models,
       CAST(CAST((20000 * count(*) FILTER (WHERE m.gasoline_consumption IS NULL) + count(*))
                 // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS nulls_percentage
FROM shop_models m
JOIN shop_brands b ON m.brand_id = b.id
GROUP BY b.name
