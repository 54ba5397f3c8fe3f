-- Sale-line keys staged more than once, with versions, sources and load times.
SELECT sale_id, product_id, count(*) AS deliveries,
       count(DISTINCT (sale_id, sale_date, store_id, product_id, customer_id, quantity,
                       unit_price, total_amount, source_system, source_loaded_at)) AS versions,
       list_sort(list_distinct(list(source_system))) AS sources,
       min(source_loaded_at) AS first_loaded_at, max(source_loaded_at) AS last_loaded_at,
       count(*) FILTER (WHERE source_loaded_at IS NULL) AS undated
FROM stg_sales
WHERE sale_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY sale_id, product_id
HAVING count(*) > 1
