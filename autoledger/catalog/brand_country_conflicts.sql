-- Brands whose rows name two or more cleaned countries.
WITH parts AS (
    SELECT auto,
           CASE WHEN strpos(auto, ' ') > 0 THEN left(auto, strpos(auto, ' ') - 1) ELSE auto END AS tok,
           CASE WHEN strpos(auto, ',') > 0 THEN left(auto, strpos(auto, ',') - 1) ELSE auto END AS head,
           CASE WHEN strpos(auto, ',') > 0 THEN substr(auto, strpos(auto, ',') + 1) END AS after_comma
    FROM (SELECT DISTINCT auto FROM raw_car_sales WHERE auto IS NOT NULL)
), fields AS (
    SELECT auto, tok, after_comma,
           CASE WHEN tok = '' OR strpos(head, tok) = 0 THEN ''
                ELSE substr(head, strpos(head, tok) + length(tok)) END AS rest
    FROM parts
), parsed AS (
    SELECT auto,
           CASE WHEN strpos(tok, ',') > 0 THEN left(tok, strpos(tok, ',') - 1) ELSE tok END AS brand,
           trim(CASE WHEN (CASE WHEN tok <> '' AND strpos(rest, tok) > 0
                                THEN left(rest, strpos(rest, tok) - 1) ELSE rest END) = ''
                     THEN 'Без названия'
                     ELSE (CASE WHEN tok <> '' AND strpos(rest, tok) > 0
                                THEN left(rest, strpos(rest, tok) - 1) ELSE rest END) END, ' ') AS model,
           CASE WHEN after_comma IS NULL THEN ''
                WHEN strpos(after_comma, ',') > 0 THEN trim(left(after_comma, strpos(after_comma, ',') - 1), ' ')
                ELSE trim(after_comma, ' ') END AS color
    FROM fields
), pairs AS (
    SELECT DISTINCT p.brand, CASE WHEN brand_origin IS NULL OR trim(brand_origin, ' ') = ''
                OR lower(trim(brand_origin, ' ')) = 'null' THEN 'Не указана'
           ELSE trim(brand_origin, ' ') END AS country
    FROM raw_car_sales r JOIN parsed p ON r.auto = p.auto
)
SELECT brand, count(*) AS country_count, string_agg(country, ', ' ORDER BY country) AS countries
FROM pairs
GROUP BY brand
HAVING count(*) >= 2
