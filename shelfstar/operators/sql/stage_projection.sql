-- Every staged sale line as the fixed ten-column list, nothing filtered.
SELECT sale_id, sale_date, store_id, product_id, customer_id, quantity,
       unit_price, total_amount, source_system, source_loaded_at
FROM stg_sales
