-- Buyer names held by two or more customer records of the built warehouse.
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
), raw AS (
    SELECT r.*, p.brand, p.model, p.color,
           CASE WHEN brand_origin IS NULL OR trim(brand_origin, ' ') = ''
                OR lower(trim(brand_origin, ' ')) = 'null' THEN 'Не указана'
           ELSE trim(brand_origin, ' ') END AS country
    FROM raw_car_sales r JOIN parsed p ON r.auto = p.auto
), countries AS (
    SELECT row_number() OVER (ORDER BY name) AS id, name
    FROM (SELECT DISTINCT CASE WHEN brand_origin IS NULL OR trim(brand_origin, ' ') = ''
                OR lower(trim(brand_origin, ' ')) = 'null' THEN 'Не указана'
           ELSE trim(brand_origin, ' ') END AS name FROM raw_car_sales)
), colors AS (
    SELECT row_number() OVER (ORDER BY name) AS id, name
    FROM (SELECT DISTINCT color AS name FROM raw WHERE color <> '')
), brands AS (
    SELECT row_number() OVER (ORDER BY b.brand) AS id, b.brand AS name, c.id AS country_id
    FROM (SELECT brand, any_value(country) AS country FROM raw GROUP BY brand) b
    JOIN countries c ON c.name = b.country
), models AS (
    SELECT row_number() OVER (ORDER BY m.model, b.id, m.gasoline_consumption NULLS LAST) AS id,
           b.id AS brand_id, m.model AS name, m.gasoline_consumption
    FROM (SELECT DISTINCT brand, model, gasoline_consumption FROM raw) m
    JOIN brands b ON b.name = m.brand
), customers AS (
    SELECT row_number() OVER (ORDER BY person, phone NULLS LAST) AS id, person AS full_name, phone
    FROM (SELECT DISTINCT person, phone FROM raw_car_sales WHERE person IS NOT NULL)
), car_keys AS (
    SELECT r.*, m.id AS model_id, k.id AS color_id
    FROM raw r
    JOIN brands b ON b.name = r.brand
    JOIN models m ON m.brand_id = b.id AND m.name = r.model
         AND m.gasoline_consumption IS NOT DISTINCT FROM r.gasoline_consumption
    JOIN colors k ON k.name = r.color
), cars AS (
    SELECT row_number() OVER (ORDER BY model_id, color_id) AS id, model_id, color_id
    FROM (SELECT DISTINCT model_id, color_id FROM car_keys)
), facts AS (
    SELECT c.id AS car_id, u.id AS customer_id, k.order_date, k.price AS final_price,
           CAST(coalesce(k.discount, 0.00) AS DECIMAL(5, 2)) AS discount,
           CAST(k.price * 100 AS HUGEINT) * 10000 AS num,
           10000 - CAST(coalesce(k.discount, 0) * 100 AS HUGEINT) AS den
    FROM car_keys k
    JOIN cars c ON c.model_id = k.model_id AND c.color_id = k.color_id
    JOIN customers u ON u.full_name = k.person AND u.phone IS NOT DISTINCT FROM k.phone
), per_customer AS (
    SELECT customer_id, count(*) AS n FROM facts GROUP BY customer_id
)
SELECT c.full_name, count(*) AS records, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS sales
FROM customers c LEFT JOIN per_customer p ON p.customer_id = c.id
GROUP BY c.full_name
HAVING count(*) >= 2
