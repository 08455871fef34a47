-- Sales whose final price differs from base * (100 - discount) / 100 to the cent.
WITH expected AS (
    SELECT id, base_price, discount, final_price,
           CAST(base_price * 100 AS HUGEINT)
             * (10000 - CAST(coalesce(discount, 0) * 100 AS HUGEINT)) AS x
    FROM shop_sales
)
SELECT id, base_price, discount, final_price,
       CAST(CAST(sign(x) * ((2 * abs(x) + 10000) // 20000) AS DECIMAL(18, 0)) * 0.01
            AS DECIMAL(12, 2)) AS expected_final
FROM expected
WHERE final_price IS DISTINCT FROM
      CAST(CAST(sign(x) * ((2 * abs(x) + 10000) // 20000) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2))
