-- Sales and mean final price for every calendar month with dated sales.
WITH priced AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
           count(*) AS sales, sum(CAST(final_price * 100 AS HUGEINT)) AS cents,
           count(final_price) AS n
    FROM shop_sales
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT year, month, sales, CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(9, 2)) AS price_avg
FROM priced
