-- Every staged line of one sales load accounted for.
WITH keys AS (
  SELECT DISTINCT sale_id, product_id FROM stg_sales
  WHERE sale_id IS NOT NULL AND product_id IS NOT NULL
), marked AS (
  SELECT k.*, EXISTS (SELECT 1 FROM fact_sales f
                      WHERE f.sale_id = k.sale_id AND f.product_id = k.product_id) AS stored
  FROM keys k
)
SELECT (SELECT count(*) FROM stg_sales) AS staged,
       (SELECT count(*) FROM stg_sales WHERE sale_id IS NULL OR product_id IS NULL) AS quarantined,
       (SELECT count(*) FROM stg_sales WHERE sale_id IS NOT NULL AND product_id IS NOT NULL)
         - (SELECT count(*) FROM keys) AS collapsed,
       (SELECT count(*) FROM marked WHERE stored) AS already_stored,
       (SELECT count(*) FROM marked WHERE NOT stored) AS inserted,
       (SELECT count(*) FROM fact_sales) AS fact_before,
       (SELECT count(*) FROM fact_sales) + (SELECT count(*) FROM marked WHERE NOT stored) AS fact_after
