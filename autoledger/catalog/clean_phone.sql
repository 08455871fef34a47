-- Each customer phone reduced to its ASCII digits.
SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits
FROM shop_customers
WHERE phone IS NOT NULL
