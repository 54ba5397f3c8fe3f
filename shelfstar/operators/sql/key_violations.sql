-- NULL and repeated keys of the staged products and users.
SELECT 'products' AS entity, product_id AS key_value, count(*) AS rows,
       count(DISTINCT (product_id, product_name, category, brand, price, stock_quantity, sku,
                       source_system, source_loaded_at)) AS distinct_rows
FROM stg_products GROUP BY product_id
HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'users', user_id, count(*),
       count(DISTINCT (user_id, first_name, last_name, email, phone, age, gender, city, state,
                       postal_code, country, source_system, source_loaded_at))
FROM stg_users GROUP BY user_id
HAVING count(*) > 1 OR user_id IS NULL
