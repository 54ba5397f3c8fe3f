-- Staged sale lines with a NULL unit price filled from the product dimension.
SELECT s.sale_id, s.sale_date, s.store_id, s.product_id, s.customer_id, s.quantity,
       COALESCE(s.unit_price, p.price) AS unit_price, s.total_amount,
       s.source_system, s.source_loaded_at
FROM stg_sales s LEFT JOIN dim_products p ON s.product_id = p.product_id
