-- The 100 customer records with the largest total paid, ties to the smaller id.
WITH totals AS (
    SELECT c.id AS customer_id, c.full_name,
           CAST(sum(s.final_price) AS DECIMAL(19, 2)) AS total_spend
    FROM shop_sales s
    JOIN shop_customers c ON s.customer_id = c.id
    GROUP BY c.id, c.full_name
)
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS INTEGER) AS rank,
       customer_id, full_name, total_spend
FROM totals
ORDER BY total_spend DESC, customer_id
LIMIT 100
