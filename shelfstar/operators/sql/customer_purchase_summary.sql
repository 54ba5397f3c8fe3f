-- Sales, lines, revenue and purchase dates per customer, with country.
SELECT f.customer_id, u.country, count(DISTINCT f.sale_id) AS sales, count(*) AS lines,
       sum(f.total_amount) AS revenue, min(f.sale_date) AS first_sale_date,
       max(f.sale_date) AS last_sale_date
FROM fact_sales f LEFT JOIN dim_users u ON f.customer_id = u.user_id
WHERE f.customer_id IS NOT NULL
GROUP BY f.customer_id, u.country
