-- Per year: buyers with a customer record, those with two or more purchases, and their share.
WITH per_buyer AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id, count(*) AS n
    FROM shop_sales
    WHERE order_date IS NOT NULL
      AND customer_id IN (SELECT id FROM shop_customers)
    GROUP BY 1, 2
)
SELECT year, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(CAST((20000 * count(*) FILTER (WHERE n >= 2) + count(*)) // (2 * count(*))
                 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS repeat_share
FROM per_buyer
GROUP BY year
