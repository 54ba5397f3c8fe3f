-- Kept staged lines whose supplied total is not exactly quantity x unit price.
WITH filled AS (
  SELECT s.sale_id, s.sale_date, s.store_id, s.product_id, s.customer_id, s.quantity,
         COALESCE(s.unit_price, p.price) AS unit_price, s.total_amount,
         s.source_system, s.source_loaded_at
  FROM stg_sales s LEFT JOIN dim_products p ON s.product_id = p.product_id
  WHERE s.sale_id IS NOT NULL AND s.product_id IS NOT NULL
), derived AS (
  SELECT sale_id, sale_date, store_id, product_id, customer_id, quantity, unit_price,
         COALESCE(total_amount, CAST(quantity * unit_price AS DECIMAL(18,2))) AS total_amount,
         source_system, source_loaded_at
  FROM filled
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sale_id, product_id
      ORDER BY source_loaded_at DESC NULLS FIRST, sale_date ASC NULLS LAST,
               store_id ASC NULLS LAST, customer_id ASC NULLS LAST, quantity ASC NULLS LAST,
               unit_price ASC NULLS LAST, total_amount ASC NULLS LAST,
               source_system ASC NULLS LAST) AS rn
    FROM derived)
  WHERE rn = 1
)
SELECT sale_id, product_id, quantity, unit_price, total_amount,
       CAST(quantity * unit_price AS DECIMAL(29,2)) AS expected,
       CAST(total_amount - quantity * unit_price AS DECIMAL(30,2)) AS difference
FROM kept
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
  AND total_amount <> quantity * unit_price
