-- Mean final price per month of 2022 over every sale row, joined to nothing.
WITH priced AS (
    SELECT CAST(month(order_date) AS INTEGER) AS month,
           sum(CAST(final_price * 100 AS HUGEINT)) AS cents, count(final_price) AS n
    FROM shop_sales
    WHERE year(order_date) = 2022
    GROUP BY 1
)
SELECT month, 2022 AS year,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.01
            AS DECIMAL(9, 2)) AS price_avg
FROM priced
ORDER BY month
