-- Enabled object sources whose key, or a fetched key, names no supported format.
WITH bad AS (
  SELECT source_name, count(*) AS n FROM raw_objects
  WHERE NOT (location LIKE '%.csv' OR location LIKE '%.json')
  GROUP BY source_name
)
SELECT m.source_name, m.location, COALESCE(b.n, 0) AS bad_objects
FROM source_manifest m LEFT JOIN bad b ON b.source_name = m.source_name
WHERE m.enabled AND m.kind = 'object'
  AND (NOT (m.location LIKE '%.csv' OR m.location LIKE '%.json') OR COALESCE(b.n, 0) > 0)
