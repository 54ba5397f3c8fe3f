-- Customers referenced by staged sale lines that no user table holds.
SELECT customer_id, count(*) AS lines, count(DISTINCT sale_id) AS sales
FROM stg_sales
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT user_id FROM dim_users)
  AND customer_id NOT IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)
GROUP BY customer_id
