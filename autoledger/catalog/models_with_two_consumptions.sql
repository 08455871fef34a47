-- Model names listed two or more times under one brand.
SELECT brand_id, name, count(*) AS rows,
       min(gasoline_consumption) AS min_consumption,
       max(gasoline_consumption) AS max_consumption,
       count(*) FILTER (WHERE gasoline_consumption IS NULL) > 0 AS has_null
FROM shop_models
GROUP BY brand_id, name
HAVING count(*) >= 2
