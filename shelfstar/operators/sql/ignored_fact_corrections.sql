-- Kept staged lines for stored keys whose values differ from the stored line.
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
SELECT k.sale_id, k.product_id,
       list_filter([
         CASE WHEN k.sale_date IS DISTINCT FROM f.sale_date THEN 'sale_date' END,
         CASE WHEN k.store_id IS DISTINCT FROM f.store_id THEN 'store_id' END,
         CASE WHEN k.customer_id IS DISTINCT FROM f.customer_id THEN 'customer_id' END,
         CASE WHEN k.quantity IS DISTINCT FROM f.quantity THEN 'quantity' END,
         CASE WHEN k.unit_price IS DISTINCT FROM f.unit_price THEN 'unit_price' END,
         CASE WHEN k.total_amount IS DISTINCT FROM f.total_amount THEN 'total_amount' END,
         CASE WHEN k.source_system IS DISTINCT FROM f.source_system THEN 'source_system' END
       ], lambda x: x IS NOT NULL) AS differing,
       f.quantity AS stored_quantity, k.quantity AS staged_quantity,
       f.total_amount AS stored_total, k.total_amount AS staged_total
FROM kept k JOIN fact_sales f ON k.sale_id = f.sale_id AND k.product_id = f.product_id
WHERE k.sale_date IS DISTINCT FROM f.sale_date OR k.store_id IS DISTINCT FROM f.store_id
   OR k.customer_id IS DISTINCT FROM f.customer_id OR k.quantity IS DISTINCT FROM f.quantity
   OR k.unit_price IS DISTINCT FROM f.unit_price OR k.total_amount IS DISTINCT FROM f.total_amount
   OR k.source_system IS DISTINCT FROM f.source_system
