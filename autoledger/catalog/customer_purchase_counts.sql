-- Per customer record with sales: purchases and exact total paid.
SELECT c.id AS customer_id, c.full_name, count(*) AS purchases,
       CAST(sum(s.final_price) AS DECIMAL(19, 2)) AS total_spend
FROM shop_sales s
JOIN shop_customers c ON s.customer_id = c.id
GROUP BY c.id, c.full_name
