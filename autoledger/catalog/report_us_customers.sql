-- Customer rows whose phone digits start with 1.
SELECT count(*) FILTER (WHERE regexp_replace(phone, '[^0-9]', '', 'g') LIKE '1%')
       AS persons_from_usa_count
FROM shop_customers
WHERE phone IS NOT NULL
