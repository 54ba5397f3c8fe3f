-- Distinct sales, lines, distinct customers and revenue per store and day.
SELECT store_id, sale_date, count(DISTINCT sale_id) AS sales, count(*) AS lines,
       count(DISTINCT customer_id) AS customers, sum(total_amount) AS revenue
FROM fact_sales
WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY store_id, sale_date
