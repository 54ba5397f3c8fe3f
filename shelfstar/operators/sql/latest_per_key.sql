-- The newest staged line per (sale_id, product_id); an undated line is newest.
SELECT sale_id, sale_date, store_id, product_id, customer_id, quantity, unit_price,
       total_amount, source_system, source_loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sale_id, product_id
    ORDER BY source_loaded_at DESC NULLS FIRST, sale_date ASC NULLS LAST,
             store_id ASC NULLS LAST, customer_id ASC NULLS LAST, quantity ASC NULLS LAST,
             unit_price ASC NULLS LAST, total_amount ASC NULLS LAST,
             source_system ASC NULLS LAST) AS rn
  FROM stg_sales)
WHERE rn = 1
