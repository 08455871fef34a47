-- List price before discount of each distinct (price, discount) pair, exact in cents.
WITH pairs AS (
    SELECT price, discount, coalesce(discount, 0.00) AS discount_applied,
           CAST(price * 100 AS HUGEINT) * 10000 AS num,
           10000 - CAST(coalesce(discount, 0) * 100 AS HUGEINT) AS den
    FROM (SELECT DISTINCT price, discount FROM raw_car_sales WHERE price IS NOT NULL)
)
SELECT price, discount, CAST(discount_applied AS DECIMAL(5, 2)) AS discount_applied,
       CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den)))
                 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(9, 2)) AS base_price
FROM pairs
