-- Mean final price per brand and year, exact in cents, rounded half away from zero.
WITH priced AS (
    SELECT b.name AS brand_name, CAST(year(s.order_date) AS INTEGER) AS year,
           sum(CAST(s.final_price * 100 AS HUGEINT)) AS cents, count(s.final_price) AS n
    FROM shop_sales s
    JOIN shop_cars c ON s.car_id = c.id
    JOIN shop_models m ON c.model_id = m.id
    JOIN shop_brands b ON m.brand_id = b.id
    WHERE s.order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT brand_name, year,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.01
            AS DECIMAL(9, 2)) AS price_avg
FROM priced
ORDER BY brand_name, year
