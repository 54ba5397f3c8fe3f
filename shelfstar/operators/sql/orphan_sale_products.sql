-- Products referenced by staged sale lines that no product table holds.
SELECT product_id, count(*) AS lines, count(DISTINCT sale_id) AS sales
FROM stg_sales
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM dim_products)
  AND product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)
GROUP BY product_id
