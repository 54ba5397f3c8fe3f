-- Keys an upsert of the latest staged rows inserts, changes, rewrites and leaves alone.
WITH kp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id ORDER BY source_loaded_at DESC NULLS FIRST,
        product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST,
        price ASC NULLS LAST, stock_quantity ASC NULLS LAST, sku ASC NULLS LAST,
        source_system ASC NULLS LAST) AS rn
    FROM stg_products WHERE product_id IS NOT NULL)
  WHERE rn = 1
), ku AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id ORDER BY source_loaded_at DESC NULLS FIRST,
        first_name ASC NULLS LAST, last_name ASC NULLS LAST, email ASC NULLS LAST,
        phone ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST, city ASC NULLS LAST,
        state ASC NULLS LAST, postal_code ASC NULLS LAST, country ASC NULLS LAST,
        source_system ASC NULLS LAST) AS rn
    FROM stg_users WHERE user_id IS NOT NULL)
  WHERE rn = 1
)
SELECT 'products' AS entity,
  (SELECT count(*) FROM kp WHERE product_id NOT IN (SELECT product_id FROM dim_products)) AS inserted,
  (SELECT count(*) FROM kp k JOIN dim_products d ON k.product_id = d.product_id WHERE (k.product_name IS DISTINCT FROM d.product_name OR k.category IS DISTINCT FROM d.category
   OR k.brand IS DISTINCT FROM d.brand OR k.price IS DISTINCT FROM d.price
   OR k.stock_quantity IS DISTINCT FROM d.stock_quantity OR k.sku IS DISTINCT FROM d.sku
   OR k.source_system IS DISTINCT FROM d.source_system)) AS changed,
  (SELECT count(*) FROM kp k JOIN dim_products d ON k.product_id = d.product_id WHERE NOT (k.product_name IS DISTINCT FROM d.product_name OR k.category IS DISTINCT FROM d.category
   OR k.brand IS DISTINCT FROM d.brand OR k.price IS DISTINCT FROM d.price
   OR k.stock_quantity IS DISTINCT FROM d.stock_quantity OR k.sku IS DISTINCT FROM d.sku
   OR k.source_system IS DISTINCT FROM d.source_system)) AS unchanged,
  (SELECT count(*) FROM dim_products WHERE product_id NOT IN (SELECT product_id FROM kp)) AS untouched,
  (SELECT count(*) FROM stg_products WHERE product_id IS NULL) AS quarantined
UNION ALL
SELECT 'users',
  (SELECT count(*) FROM ku WHERE user_id NOT IN (SELECT user_id FROM dim_users)),
  (SELECT count(*) FROM ku k JOIN dim_users d ON k.user_id = d.user_id WHERE (k.first_name IS DISTINCT FROM d.first_name OR k.last_name IS DISTINCT FROM d.last_name
   OR k.email IS DISTINCT FROM d.email OR k.phone IS DISTINCT FROM d.phone
   OR k.age IS DISTINCT FROM d.age OR k.gender IS DISTINCT FROM d.gender
   OR k.city IS DISTINCT FROM d.city OR k.state IS DISTINCT FROM d.state
   OR k.postal_code IS DISTINCT FROM d.postal_code OR k.country IS DISTINCT FROM d.country
   OR k.source_system IS DISTINCT FROM d.source_system)),
  (SELECT count(*) FROM ku k JOIN dim_users d ON k.user_id = d.user_id WHERE NOT (k.first_name IS DISTINCT FROM d.first_name OR k.last_name IS DISTINCT FROM d.last_name
   OR k.email IS DISTINCT FROM d.email OR k.phone IS DISTINCT FROM d.phone
   OR k.age IS DISTINCT FROM d.age OR k.gender IS DISTINCT FROM d.gender
   OR k.city IS DISTINCT FROM d.city OR k.state IS DISTINCT FROM d.state
   OR k.postal_code IS DISTINCT FROM d.postal_code OR k.country IS DISTINCT FROM d.country
   OR k.source_system IS DISTINCT FROM d.source_system)),
  (SELECT count(*) FROM dim_users WHERE user_id NOT IN (SELECT user_id FROM ku)),
  (SELECT count(*) FROM stg_users WHERE user_id IS NULL)
