-- Sales of the year before, valued at this year's mean price per model, against what they brought.
WITH yearly AS (
    SELECT c.model_id, year(s.order_date) AS year, CAST(sum(s.final_price) AS DOUBLE) AS total, count(*) AS n
    FROM shop_sales s
    JOIN shop_cars c ON s.car_id = c.id
    WHERE s.order_date IS NOT NULL AND s.final_price > 0
    GROUP BY ALL
)
SELECT b.name AS brand_name, CAST(t.year AS INTEGER) AS year, count(*) AS models,
       100 * sum(t.total / t.n * p.n) / sum(p.total) AS price_index
FROM yearly t
JOIN yearly p ON t.model_id = p.model_id AND t.year = p.year + 1
JOIN shop_models m ON t.model_id = m.id
JOIN shop_brands b ON m.brand_id = b.id
GROUP BY b.name, t.year
