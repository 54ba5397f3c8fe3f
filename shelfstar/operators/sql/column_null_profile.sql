-- Rows, NULLs and distinct non-NULL values of every staged column.
WITH cells AS (
  SELECT 'stg_products' AS table_name, c.column_name, c.value FROM (
    SELECT unnest([
      {'column_name': 'product_id', 'value': CAST(product_id AS VARCHAR)},
      {'column_name': 'product_name', 'value': product_name},
      {'column_name': 'category', 'value': category},
      {'column_name': 'brand', 'value': brand},
      {'column_name': 'price', 'value': CAST(price AS VARCHAR)},
      {'column_name': 'stock_quantity', 'value': CAST(stock_quantity AS VARCHAR)},
      {'column_name': 'sku', 'value': sku},
      {'column_name': 'source_system', 'value': source_system},
      {'column_name': 'source_loaded_at', 'value': CAST(source_loaded_at AS VARCHAR)}
    ]) AS c FROM stg_products)
  UNION ALL
  SELECT 'stg_users', c.column_name, c.value FROM (
    SELECT unnest([
      {'column_name': 'user_id', 'value': CAST(user_id AS VARCHAR)},
      {'column_name': 'first_name', 'value': first_name},
      {'column_name': 'last_name', 'value': last_name},
      {'column_name': 'email', 'value': email},
      {'column_name': 'phone', 'value': phone},
      {'column_name': 'age', 'value': CAST(age AS VARCHAR)},
      {'column_name': 'gender', 'value': gender},
      {'column_name': 'city', 'value': city},
      {'column_name': 'state', 'value': state},
      {'column_name': 'postal_code', 'value': postal_code},
      {'column_name': 'country', 'value': country},
      {'column_name': 'source_system', 'value': source_system},
      {'column_name': 'source_loaded_at', 'value': CAST(source_loaded_at AS VARCHAR)}
    ]) AS c FROM stg_users)
  UNION ALL
  SELECT 'stg_sales', c.column_name, c.value FROM (
    SELECT unnest([
      {'column_name': 'sale_id', 'value': CAST(sale_id AS VARCHAR)},
      {'column_name': 'sale_date', 'value': CAST(sale_date AS VARCHAR)},
      {'column_name': 'store_id', 'value': CAST(store_id AS VARCHAR)},
      {'column_name': 'product_id', 'value': CAST(product_id AS VARCHAR)},
      {'column_name': 'customer_id', 'value': CAST(customer_id AS VARCHAR)},
      {'column_name': 'quantity', 'value': CAST(quantity AS VARCHAR)},
      {'column_name': 'unit_price', 'value': CAST(unit_price AS VARCHAR)},
      {'column_name': 'total_amount', 'value': CAST(total_amount AS VARCHAR)},
      {'column_name': 'source_system', 'value': source_system},
      {'column_name': 'source_loaded_at', 'value': CAST(source_loaded_at AS VARCHAR)}
    ]) AS c FROM stg_sales)
)
SELECT table_name, column_name, count(*) AS rows, count(*) - count(value) AS nulls,
       count(DISTINCT value) AS distinct_values
FROM cells GROUP BY table_name, column_name
