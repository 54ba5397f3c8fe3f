-- The users dimension after upserting each key's newest staged row (type 1).
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id ORDER BY source_loaded_at DESC NULLS FIRST, first_name ASC NULLS LAST, last_name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, postal_code ASC NULLS LAST, country ASC NULLS LAST, source_system ASC NULLS LAST) AS rn
    FROM stg_users WHERE user_id IS NOT NULL)
  WHERE rn = 1
)
SELECT user_id, first_name, last_name, email, phone, age, gender, city, state, postal_code, country, source_system, updated_at
FROM dim_users d WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.user_id = d.user_id)
UNION ALL
SELECT user_id, first_name, last_name, email, phone, age, gender, city, state, postal_code, country, source_system, TIMESTAMP '2024-07-06 15:13:00' AS updated_at
FROM kept
