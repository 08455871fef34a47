-- Per brand: sales, discounted sales, exact mean discount, list and paid revenue.
WITH per_brand AS (
    SELECT b.name AS brand_name, count(*) AS sales,
           count(*) FILTER (WHERE s.discount > 0) AS discounted_sales,
           sum(CAST(s.discount * 100 AS HUGEINT)) AS cents, count(s.discount) AS n,
           CAST(sum(s.base_price) AS DECIMAL(19, 2)) AS list_revenue,
           CAST(sum(s.final_price) AS DECIMAL(19, 2)) AS paid_revenue
    FROM shop_sales s
    JOIN shop_cars c ON s.car_id = c.id
    JOIN shop_models m ON c.model_id = m.id
    JOIN shop_brands b ON m.brand_id = b.id
    GROUP BY b.name
)
SELECT brand_name, sales, discounted_sales,
       CASE WHEN n > 0 THEN
           CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.01
                AS DECIMAL(5, 2)) END AS mean_discount,
       list_revenue, paid_revenue,
       CAST(list_revenue - paid_revenue AS DECIMAL(19, 2)) AS discount_given
FROM per_brand
