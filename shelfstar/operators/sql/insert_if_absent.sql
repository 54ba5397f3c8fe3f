-- The fact table plus the latest unfilled staged line of each key it lacks.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sale_id, product_id
      ORDER BY source_loaded_at DESC NULLS FIRST, sale_date ASC NULLS LAST,
               store_id ASC NULLS LAST, customer_id ASC NULLS LAST, quantity ASC NULLS LAST,
               unit_price ASC NULLS LAST, total_amount ASC NULLS LAST,
               source_system ASC NULLS LAST) AS rn
    FROM stg_sales WHERE sale_id IS NOT NULL AND product_id IS NOT NULL)
  WHERE rn = 1
)
SELECT sale_id, sale_date, store_id, product_id, customer_id, quantity, unit_price,
       total_amount, source_system FROM fact_sales
UNION ALL
SELECT l.sale_id, l.sale_date, l.store_id, l.product_id, l.customer_id, l.quantity,
       l.unit_price, l.total_amount, l.source_system
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f
                  WHERE f.sale_id = l.sale_id AND f.product_id = l.product_id)
