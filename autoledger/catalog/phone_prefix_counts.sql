-- Customer rows with a phone, counted by the first of its digits ('' if it has none).
SELECT left(regexp_replace(phone, '[^0-9]', '', 'g'), 1) AS first_digit, count(*) AS customers
FROM shop_customers
WHERE phone IS NOT NULL
GROUP BY 1
