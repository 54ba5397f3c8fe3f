-- Rows, NULL keys, repeated keys, exact repeats and undated rows per entity and source.
WITH p AS (
  SELECT 'products' AS entity, source_system, product_id IS NULL AS null_key,
         product_id IS NOT NULL AND count(*) OVER (PARTITION BY product_id) > 1 AS repeated,
         row_number() OVER (PARTITION BY product_id, product_name, category, brand, price,
           stock_quantity, sku, source_system, source_loaded_at) > 1 AS exact_repeat,
         source_loaded_at IS NULL AS undated
  FROM stg_products
), u AS (
  SELECT 'users', source_system, user_id IS NULL,
         user_id IS NOT NULL AND count(*) OVER (PARTITION BY user_id) > 1,
         row_number() OVER (PARTITION BY user_id, first_name, last_name, email, phone, age, gender,
           city, state, postal_code, country, source_system, source_loaded_at) > 1,
         source_loaded_at IS NULL
  FROM stg_users
), s AS (
  SELECT 'sales', source_system, sale_id IS NULL OR product_id IS NULL,
         sale_id IS NOT NULL AND product_id IS NOT NULL
           AND count(*) OVER (PARTITION BY sale_id, product_id) > 1,
         row_number() OVER (PARTITION BY sale_id, sale_date, store_id, product_id, customer_id,
           quantity, unit_price, total_amount, source_system, source_loaded_at) > 1,
         source_loaded_at IS NULL
  FROM stg_sales
), a AS (SELECT * FROM p UNION ALL SELECT * FROM u UNION ALL SELECT * FROM s)
SELECT entity, source_system, count(*) AS rows,
       count(*) FILTER (WHERE null_key) AS null_key_rows,
       count(*) FILTER (WHERE repeated) AS repeated_key_rows,
       count(*) FILTER (WHERE exact_repeat) AS exact_repeat_rows,
       count(*) FILTER (WHERE undated) AS null_loaded_at
FROM a GROUP BY entity, source_system
