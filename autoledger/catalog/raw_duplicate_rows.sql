-- Raw rows equal in all nine columns (NULL equal to NULL) that occur twice or more.
SELECT id, auto, gasoline_consumption, price, order_date, person, phone, discount, brand_origin,
       count(*) AS copies
FROM raw_car_sales
GROUP BY ALL
HAVING count(*) >= 2
