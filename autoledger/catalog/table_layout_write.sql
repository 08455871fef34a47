-- Rows of the stored sales per order year (NULL year one partition).
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS rows
FROM shop_sales
GROUP BY 1
