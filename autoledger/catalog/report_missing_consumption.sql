-- Percentage of model rows with no consumption, exact, rounded half away from zero.
SELECT CAST(CAST((20000 * count(*) FILTER (WHERE gasoline_consumption IS NULL) + count(*))
                 // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2))
       AS nulls_percentage_gasoline_consumption
FROM shop_models
