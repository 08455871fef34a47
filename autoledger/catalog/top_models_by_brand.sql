-- The three model names of each brand with the most sales, ties to the smaller name.
WITH per_model AS (
    SELECT b.name AS brand_name, m.name AS model_name, count(*) AS sales,
           CAST(sum(s.final_price) AS DECIMAL(19, 2)) AS revenue
    FROM shop_sales s
    JOIN shop_cars c ON s.car_id = c.id
    JOIN shop_models m ON c.model_id = m.id
    JOIN shop_brands b ON m.brand_id = b.id
    GROUP BY 1, 2
), ranked AS (
    SELECT brand_name,
           CAST(row_number() OVER (PARTITION BY brand_name ORDER BY sales DESC, model_name) AS INTEGER) AS rank,
           model_name, sales, revenue
    FROM per_model
)
SELECT * FROM ranked WHERE rank <= 3
