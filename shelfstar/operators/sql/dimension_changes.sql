-- Old and new text of every product attribute an upsert overwrites with another value.
WITH kp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id ORDER BY source_loaded_at DESC NULLS FIRST,
        product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST,
        price ASC NULLS LAST, stock_quantity ASC NULLS LAST, sku ASC NULLS LAST,
        source_system ASC NULLS LAST) AS rn
    FROM stg_products WHERE product_id IS NOT NULL)
  WHERE rn = 1
), cells AS (
  SELECT k.product_id, unnest([
    {'c': 'product_name', 'o': d.product_name, 'n': k.product_name, 'x': k.product_name IS DISTINCT FROM d.product_name},
    {'c': 'category', 'o': d.category, 'n': k.category, 'x': k.category IS DISTINCT FROM d.category},
    {'c': 'brand', 'o': d.brand, 'n': k.brand, 'x': k.brand IS DISTINCT FROM d.brand},
    {'c': 'price', 'o': CAST(d.price AS VARCHAR), 'n': CAST(k.price AS VARCHAR), 'x': k.price IS DISTINCT FROM d.price},
    {'c': 'stock_quantity', 'o': CAST(d.stock_quantity AS VARCHAR), 'n': CAST(k.stock_quantity AS VARCHAR), 'x': k.stock_quantity IS DISTINCT FROM d.stock_quantity},
    {'c': 'sku', 'o': d.sku, 'n': k.sku, 'x': k.sku IS DISTINCT FROM d.sku},
    {'c': 'source_system', 'o': d.source_system, 'n': k.source_system, 'x': k.source_system IS DISTINCT FROM d.source_system}
  ]) AS cell
  FROM kp k JOIN dim_products d ON k.product_id = d.product_id
)
SELECT product_id, cell.c AS column_name, cell.o AS old_value, cell.n AS new_value
FROM cells WHERE cell.x
