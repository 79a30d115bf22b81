-- Catalog entries with their join key (the catalog holds no NULL or repeated Model).
SELECT Model, Task, HF_URL, CASE WHEN HF_URL IS NULL THEN NULL ELSE string_split(HF_URL, '/')[-1] END AS AIE_name
FROM model_catalog
