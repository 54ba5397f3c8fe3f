-- Per day and product the price that the day's sales load filled in, with the lines it went to.
WITH staged AS (
  SELECT *, CAST(COALESCE(source_loaded_at, max(source_loaded_at) OVER ()) AS DATE) AS day FROM stg_products
), prices AS (
  SELECT product_id, day, price FROM staged WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY product_id, day
    ORDER BY source_loaded_at DESC NULLS FIRST, product_name ASC NULLS LAST, category ASC NULLS LAST,
             brand ASC NULLS LAST, price ASC NULLS LAST, stock_quantity ASC NULLS LAST, sku ASC NULLS LAST,
             source_system ASC NULLS LAST) = 1
  UNION ALL SELECT product_id, DATE '1900-01-01', price FROM dim_products
), sales AS (
  SELECT *, CAST(COALESCE(source_loaded_at, max(source_loaded_at) OVER ()) AS DATE) AS day FROM stg_sales
), priced AS (
  SELECT s.*, p.price AS current_price
  FROM sales s ASOF LEFT JOIN prices p ON s.product_id = p.product_id AND s.day >= p.day
  WHERE s.sale_id IS NOT NULL AND s.product_id IS NOT NULL
), lines AS (
  SELECT day, sale_id, sale_date, store_id, product_id, customer_id, quantity,
         COALESCE(unit_price, current_price) AS unit_price,
         COALESCE(total_amount, CAST(quantity * COALESCE(unit_price, current_price) AS DECIMAL(18,2))) AS total_amount,
         source_system, source_loaded_at, current_price, unit_price IS NULL AND current_price IS NOT NULL AS filled
  FROM priced
), added AS (
  SELECT * FROM lines ANTI JOIN fact_sales USING (sale_id, product_id)
  QUALIFY row_number() OVER (
    PARTITION BY sale_id, product_id
    ORDER BY day, source_loaded_at DESC NULLS FIRST, sale_date ASC NULLS LAST,
             store_id ASC NULLS LAST, customer_id ASC NULLS LAST, quantity ASC NULLS LAST,
             unit_price ASC NULLS LAST, total_amount ASC NULLS LAST, source_system ASC NULLS LAST) = 1
), stored AS (
  SELECT day, product_id, count(*) AS stored_lines FROM added a
  WHERE (day, sale_id, product_id, hash(sale_date, store_id, customer_id, quantity, unit_price, total_amount, source_system)) IN (
    SELECT (day, sale_id, product_id, hash(sale_date, store_id, customer_id, quantity, unit_price, total_amount, source_system))
    FROM lines WHERE filled)
  GROUP BY day, product_id
), latest AS (
  SELECT product_id, arg_max(struct_pack(price := price), day).price AS latest_price FROM prices GROUP BY product_id
), fills AS (
  SELECT day, product_id, max(current_price) AS price, count(*) AS filled_lines FROM lines WHERE filled GROUP BY day, product_id
)
SELECT day, product_id, price, filled_lines, COALESCE(stored_lines, 0), latest_price
FROM fills LEFT JOIN stored USING (day, product_id) LEFT JOIN latest USING (product_id)
