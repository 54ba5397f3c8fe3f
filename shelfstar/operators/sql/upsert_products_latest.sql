-- The products dimension after upserting each key's newest staged row (type 1).
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id ORDER BY source_loaded_at DESC NULLS FIRST, product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, stock_quantity ASC NULLS LAST, sku ASC NULLS LAST, source_system ASC NULLS LAST) AS rn
    FROM stg_products WHERE product_id IS NOT NULL)
  WHERE rn = 1
)
SELECT product_id, product_name, category, brand, price, stock_quantity, sku, source_system, updated_at
FROM dim_products d WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.product_id = d.product_id)
UNION ALL
SELECT product_id, product_name, category, brand, price, stock_quantity, sku, source_system, TIMESTAMP '2024-07-06 15:13:00' AS updated_at
FROM kept
