-- The fact table after one load for each day: the first day's latest line of a key, priced as of that day.
WITH products AS (
  SELECT *, CAST(COALESCE(source_loaded_at, max(source_loaded_at) OVER ()) AS DATE) AS day FROM stg_products
), prices AS (
  SELECT product_id, day, price FROM products WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY product_id, day
    ORDER BY source_loaded_at DESC NULLS FIRST, product_name ASC NULLS LAST, category ASC NULLS LAST,
             brand ASC NULLS LAST, price ASC NULLS LAST, stock_quantity ASC NULLS LAST, sku ASC NULLS LAST,
             source_system ASC NULLS LAST) = 1
  UNION ALL SELECT product_id, DATE '1900-01-01', price FROM dim_products
), sales AS (
  SELECT *, CAST(COALESCE(source_loaded_at, max(source_loaded_at) OVER ()) AS DATE) AS day FROM stg_sales
), filled AS (
  SELECT s.* REPLACE (COALESCE(s.unit_price, p.price) AS unit_price)
  FROM sales s ASOF LEFT JOIN prices p ON s.product_id = p.product_id AND s.day >= p.day
  WHERE s.sale_id IS NOT NULL AND s.product_id IS NOT NULL
), derived AS (
  SELECT * REPLACE (COALESCE(total_amount, CAST(quantity * unit_price AS DECIMAL(18,2))) AS total_amount) FROM filled
), kept AS (
  SELECT * FROM derived
  QUALIFY row_number() OVER (
    PARTITION BY sale_id, product_id
    ORDER BY day, source_loaded_at DESC NULLS FIRST, sale_date ASC NULLS LAST,
             store_id ASC NULLS LAST, customer_id ASC NULLS LAST, quantity ASC NULLS LAST,
             unit_price ASC NULLS LAST, total_amount ASC NULLS LAST, source_system ASC NULLS LAST) = 1
)
SELECT sale_id, sale_date, store_id, product_id, customer_id, quantity, unit_price, total_amount, source_system,
       CAST(NULL AS DATE) AS loaded_on
FROM fact_sales
UNION ALL
SELECT sale_id, sale_date, store_id, product_id, customer_id, quantity, unit_price, total_amount, source_system, day
FROM kept ANTI JOIN fact_sales USING (sale_id, product_id)
