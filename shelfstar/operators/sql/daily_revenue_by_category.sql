-- Lines, quantity, revenue and missing totals per sale date and category.
SELECT f.sale_date, p.category, count(*) AS lines, sum(f.quantity) AS quantity,
       sum(f.total_amount) AS revenue, count(*) FILTER (WHERE f.total_amount IS NULL) AS missing_total
FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY f.sale_date, p.category
