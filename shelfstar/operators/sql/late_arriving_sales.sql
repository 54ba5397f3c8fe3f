-- Latest staged lines loaded more than 30 days after their sale date.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sale_id, product_id
      ORDER BY source_loaded_at DESC NULLS FIRST, sale_date ASC NULLS LAST,
               store_id ASC NULLS LAST, customer_id ASC NULLS LAST, quantity ASC NULLS LAST,
               unit_price ASC NULLS LAST, total_amount ASC NULLS LAST,
               source_system ASC NULLS LAST) AS rn
    FROM stg_sales)
  WHERE rn = 1
)
SELECT sale_id, product_id, sale_date, CAST(source_loaded_at AS DATE) AS loaded_date,
       CAST(date_diff('day', sale_date, CAST(source_loaded_at AS DATE)) AS INTEGER) AS lag_days
FROM latest
WHERE sale_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL
  AND source_loaded_at IS NOT NULL
  AND date_diff('day', sale_date, CAST(source_loaded_at AS DATE)) > 30
