-- Buying customers, lines and revenue per month and customer country.
SELECT CAST(date_trunc('month', f.sale_date) AS DATE) AS month, u.country,
       count(DISTINCT f.customer_id) AS customers, count(*) AS lines,
       sum(f.total_amount) AS revenue
FROM fact_sales f LEFT JOIN dim_users u ON f.customer_id = u.user_id
WHERE f.sale_date IS NOT NULL
GROUP BY 1, 2
