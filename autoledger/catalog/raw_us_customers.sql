-- Built customer records whose phone digits start with 1.
SELECT count(*) AS persons_from_usa_count
FROM (SELECT DISTINCT person, phone FROM raw_car_sales WHERE person IS NOT NULL AND phone IS NOT NULL)
WHERE regexp_replace(phone, '[^0-9]', '', 'g') LIKE '1%'
