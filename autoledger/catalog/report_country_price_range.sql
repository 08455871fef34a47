-- List-price extremes per brand country name; NULL or unknown names get one label.
WITH ranged AS (
    SELECT k.name AS country, max(s.base_price) AS price_max, min(s.base_price) AS price_min
    FROM shop_sales s
    JOIN shop_cars c ON s.car_id = c.id
    JOIN shop_models m ON c.model_id = m.id
    JOIN shop_brands b ON m.brand_id = b.id
    LEFT JOIN shop_countries k ON b.country_id = k.id
    GROUP BY k.name
)
SELECT CASE WHEN country IS NULL OR country = 'Не указана' THEN 'страна не указана'
            ELSE country END AS brand_origin,
       price_max, price_min
FROM ranged
ORDER BY (country IS NULL OR country = 'Не указана'), brand_origin
