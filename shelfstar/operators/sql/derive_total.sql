-- Price-filled staged lines with a NULL total derived as quantity x unit price.
WITH filled AS (
  SELECT s.sale_id, s.sale_date, s.store_id, s.product_id, s.customer_id, s.quantity,
         COALESCE(s.unit_price, p.price) AS unit_price, s.total_amount,
         s.source_system, s.source_loaded_at
  FROM stg_sales s LEFT JOIN dim_products p ON s.product_id = p.product_id
)
SELECT sale_id, sale_date, store_id, product_id, customer_id, quantity, unit_price,
       COALESCE(total_amount, CAST(quantity * unit_price AS DECIMAL(18,2))) AS total_amount,
       source_system, source_loaded_at
FROM filled
