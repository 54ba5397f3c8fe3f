-- The ten products with the highest stored revenue and their share of it.
WITH per AS (
  SELECT product_id, sum(total_amount) AS revenue, count(*) AS lines
  FROM fact_sales GROUP BY product_id HAVING sum(total_amount) IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id ASC) AS revenue_rank FROM per
)
SELECT r.revenue_rank, r.product_id, p.product_name, r.revenue, r.lines,
       CAST(r.revenue AS DOUBLE) / (SELECT CAST(sum(revenue) AS DOUBLE) FROM per) AS share
FROM ranked r LEFT JOIN dim_products p ON r.product_id = p.product_id
WHERE r.revenue_rank <= 10
