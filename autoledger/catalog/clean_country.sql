-- Each distinct brand origin and the country it stands for.
SELECT brand_origin,
       CASE WHEN brand_origin IS NULL OR trim(brand_origin, ' ') = ''
                OR lower(trim(brand_origin, ' ')) = 'null' THEN 'Не указана'
           ELSE trim(brand_origin, ' ') END AS country
FROM (SELECT DISTINCT brand_origin FROM raw_car_sales)
