-- Raw rows and distinct descriptors hitting each parsing quirk.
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
), hits AS (
    SELECT r.auto, p.color = '' AS no_color, p.model = 'Без названия' AS unnamed_model,
           p.model = '' AS empty_model,
           length(r.auto) - length(replace(r.auto, ',', '')) >= 2 AS extra_field,
           p.brand = '' AS empty_brand
    FROM raw_car_sales r JOIN parsed p ON r.auto = p.auto
)
SELECT 'no_color' AS anomaly, count(*) FILTER (WHERE no_color) AS rows,
       count(DISTINCT auto) FILTER (WHERE no_color) AS distinct_autos FROM hits
UNION ALL SELECT 'unnamed_model', count(*) FILTER (WHERE unnamed_model),
       count(DISTINCT auto) FILTER (WHERE unnamed_model) FROM hits
UNION ALL SELECT 'empty_model', count(*) FILTER (WHERE empty_model),
       count(DISTINCT auto) FILTER (WHERE empty_model) FROM hits
UNION ALL SELECT 'extra_field', count(*) FILTER (WHERE extra_field),
       count(DISTINCT auto) FILTER (WHERE extra_field) FROM hits
UNION ALL SELECT 'empty_brand', count(*) FILTER (WHERE empty_brand),
       count(DISTINCT auto) FILTER (WHERE empty_brand) FROM hits
