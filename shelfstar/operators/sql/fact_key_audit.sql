-- Key health of the fact table after one sales load.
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
), fact AS (
  SELECT sale_id, product_id, unit_price, total_amount FROM fact_sales
  UNION ALL
  SELECT k.sale_id, k.product_id, k.unit_price, k.total_amount
  FROM kept k
  WHERE NOT EXISTS (SELECT 1 FROM fact_sales f
                    WHERE f.sale_id = k.sale_id AND f.product_id = k.product_id)
), per_key AS (
  SELECT sale_id, product_id, count(*) AS n FROM fact GROUP BY sale_id, product_id
)
SELECT (SELECT count(*) FROM fact) AS rows,
       (SELECT count(*) FROM per_key) AS distinct_keys,
       (SELECT count(*) FROM fact WHERE sale_id IS NULL OR product_id IS NULL) AS null_keys,
       (SELECT count(*) FROM per_key WHERE n > 1) AS repeated_keys,
       (SELECT count(*) FROM fact WHERE unit_price IS NULL) AS null_price,
       (SELECT count(*) FROM fact WHERE total_amount IS NULL) AS null_total
