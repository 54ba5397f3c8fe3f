-- Pairs of products that share a sale, and how much more often than by chance.
WITH held AS (
  SELECT DISTINCT sale_id, product_id FROM fact_sales
), per AS (
  SELECT product_id, count(sale_id) AS n FROM held GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sales
  FROM held a JOIN held b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
  GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, p.sales, a.n AS sales_a, b.n AS sales_b,
       CAST(p.sales * (SELECT count(DISTINCT sale_id) FROM held) AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs p JOIN per a ON p.product_a = a.product_id JOIN per b ON p.product_b = b.product_id
