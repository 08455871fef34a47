-- Brands after deleting the country named 'Japan': links to it become NULL.
SELECT b.id, b.name,
       CASE WHEN b.country_id IN (SELECT id FROM shop_countries WHERE name = 'Japan') THEN NULL
            ELSE b.country_id END AS country_id
FROM shop_brands b
