-- Dense id of every customer record by name, phone (NULL last), then old id.
SELECT id, row_number() OVER (ORDER BY full_name, phone NULLS LAST, id) AS new_id
FROM shop_customers
