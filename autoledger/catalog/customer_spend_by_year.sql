-- Purchases and exact total paid per customer record and year of sale.
SELECT s.customer_id, c.full_name, s.order_year, s.purchases, s.total_spend
FROM (
    SELECT customer_id, year(order_date) AS order_year, count(*) AS purchases, sum(final_price) AS total_spend
    FROM shop_sales
    GROUP BY 1, 2
) s
JOIN shop_customers c ON c.id = s.customer_id
