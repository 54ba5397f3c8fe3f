-- Stored sale lines with the non-null values of their latest staged line.
WITH latest AS (
  SELECT * FROM stg_sales
  WHERE sale_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY sale_id, product_id
    ORDER BY source_loaded_at DESC NULLS FIRST, sale_date ASC NULLS LAST,
             store_id ASC NULLS LAST, customer_id ASC NULLS LAST, quantity ASC NULLS LAST,
             unit_price ASC NULLS LAST, total_amount ASC NULLS LAST,
             source_system ASC NULLS LAST) = 1
), merged AS (
  SELECT f.*, l.total_amount AS staged_total,
         COALESCE(l.sale_date, f.sale_date) AS new_date, COALESCE(l.store_id, f.store_id) AS new_store,
         COALESCE(l.customer_id, f.customer_id) AS new_customer, COALESCE(l.quantity, f.quantity) AS new_quantity,
         COALESCE(l.unit_price, f.unit_price) AS new_price, COALESCE(l.source_system, f.source_system) AS new_system
  FROM fact_sales f LEFT JOIN latest l ON f.sale_id = l.sale_id AND f.product_id = l.product_id
), totalled AS (
  SELECT *, CASE
    WHEN staged_total IS NOT NULL THEN staged_total
    WHEN (new_quantity IS DISTINCT FROM quantity OR new_price IS DISTINCT FROM unit_price)
         AND new_quantity * new_price IS NOT NULL THEN CAST(new_quantity * new_price AS DECIMAL(18,2))
    ELSE total_amount END AS new_total
  FROM merged
)
SELECT sale_id, new_date AS sale_date, new_store AS store_id, product_id, new_customer AS customer_id,
       new_quantity AS quantity, new_price AS unit_price, new_total AS total_amount, new_system AS source_system,
       (sale_date, store_id, customer_id, quantity, unit_price, total_amount, source_system)
         IS DISTINCT FROM (new_date, new_store, new_customer, new_quantity, new_price, new_total, new_system) AS corrected
FROM totalled
