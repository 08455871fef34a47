-- Brand of each dated sale and of the same customer's next one.
WITH sold AS (
    SELECT DISTINCT s.id, s.customer_id, s.order_date, b.name AS brand_name
    FROM shop_sales s
    JOIN shop_cars c ON s.car_id = c.id
    JOIN shop_models m ON c.model_id = m.id
    JOIN shop_brands b ON m.brand_id = b.id
    WHERE s.order_date IS NOT NULL
), pairs AS (
    SELECT brand_name, lead(brand_name) OVER (PARTITION BY customer_id ORDER BY order_date, id) AS next_brand_name
    FROM sold
), counted AS (
    SELECT brand_name, next_brand_name, count(*) AS purchases
    FROM pairs
    WHERE next_brand_name IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, CAST(sum(purchases) OVER (PARTITION BY brand_name) AS BIGINT) AS total FROM counted
)
SELECT brand_name, next_brand_name, purchases,
       CAST(CAST((20000 * purchases + total) // (2 * total) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS share_pct
FROM shares
