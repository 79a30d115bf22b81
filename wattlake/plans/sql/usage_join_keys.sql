-- Join key of each usage line: last path segment of its catalog-mapped hub URL.
WITH mapped AS (
  SELECT u.usage_id, u.ingested_at, u.Model, coalesce(c.HF_URL, u.HF_URL) AS HF_URL
  FROM usage_daily u LEFT JOIN model_catalog c ON u.Model = c.Model
)
SELECT usage_id, ingested_at, Model, HF_URL, CASE WHEN HF_URL IS NULL THEN NULL ELSE string_split(HF_URL, '/')[-1] END AS AIE_name
FROM mapped
