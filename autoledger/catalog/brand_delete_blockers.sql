-- Per brand: its models, the cars using them, and whether it may be deleted.
WITH models AS (
    SELECT brand_id, count(*) AS models FROM shop_models GROUP BY brand_id
), cars AS (
    SELECT m.brand_id, count(*) AS blocking_cars
    FROM shop_cars c JOIN shop_models m ON c.model_id = m.id
    GROUP BY m.brand_id
)
SELECT b.id AS brand_id, coalesce(m.models, 0) AS models,
       coalesce(c.blocking_cars, 0) AS blocking_cars, coalesce(c.blocking_cars, 0) = 0 AS deletable
FROM shop_brands b
LEFT JOIN models m ON m.brand_id = b.id
LEFT JOIN cars c ON c.brand_id = b.id
