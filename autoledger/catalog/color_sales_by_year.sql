-- Cars sold per color name and year of sale.
SELECT k.name AS color_name, CAST(year(s.order_date) AS INTEGER) AS year, count(*) AS sales
FROM shop_sales s
JOIN shop_cars c ON s.car_id = c.id
JOIN shop_colors k ON c.color_id = k.id
WHERE s.order_date IS NOT NULL
GROUP BY 1, 2
