-- Per brand name: sales, exact revenue and mean price paid.
WITH priced AS (
    SELECT b.name AS brand_name, count(*) AS n, sum(s.final_price) AS revenue,
           sum(CAST(s.final_price * 100 AS HUGEINT)) AS cents
    FROM shop_sales s
    JOIN shop_cars c ON s.car_id = c.id
    JOIN shop_models m ON c.model_id = m.id
    JOIN shop_brands b ON m.brand_id = b.id
    GROUP BY b.name
)
SELECT brand_name, n AS sales, CAST(revenue AS DECIMAL(19, 2)) AS revenue,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(9, 2)) AS price_avg
FROM priced
