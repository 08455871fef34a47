-- Every purchase of a known customer, in the customer's own order.
SELECT s.customer_id, row_number() OVER w AS purchase_no, c.full_name, s.id AS sale_id, s.order_date,
       CAST(s.order_date - lag(s.order_date) OVER w AS INTEGER) AS days_since_previous, s.final_price,
       CAST(sum(s.final_price) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(19, 2)) AS spend_to_date
FROM shop_sales s
JOIN shop_customers c ON s.customer_id = c.id
WINDOW w AS (PARTITION BY s.customer_id ORDER BY s.order_date NULLS LAST, s.id)
