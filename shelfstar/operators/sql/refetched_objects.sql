-- Locations fetched more than once, with distinct bodies, fetch times and statuses.
SELECT location, count(*) AS fetches, count(DISTINCT body) AS distinct_bodies,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       list_sort(list_distinct(list(http_status))) AS statuses
FROM raw_objects
GROUP BY location
HAVING count(*) > 1
