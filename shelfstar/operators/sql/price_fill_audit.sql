-- Per source system: prices filled, totals derived, values still missing.
WITH j AS (
  SELECT s.*, p.price AS dim_price, p.product_id IS NOT NULL AS known,
         COALESCE(s.unit_price, p.price) AS price_after
  FROM stg_sales s LEFT JOIN dim_products p ON s.product_id = p.product_id
), t AS (
  SELECT *, COALESCE(total_amount, CAST(quantity * price_after AS DECIMAL(18,2))) AS total_after FROM j
)
SELECT source_system, count(*) AS rows,
       count(*) FILTER (WHERE unit_price IS NULL AND price_after IS NOT NULL) AS price_filled,
       count(*) FILTER (WHERE price_after IS NULL) AS price_missing,
       count(*) FILTER (WHERE total_amount IS NULL AND total_after IS NOT NULL) AS total_derived,
       count(*) FILTER (WHERE total_after IS NULL) AS total_missing,
       count(*) FILTER (WHERE product_id IS NOT NULL AND NOT known) AS unknown_product
FROM t GROUP BY source_system
