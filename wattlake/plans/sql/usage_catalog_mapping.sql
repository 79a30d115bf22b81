-- Usage lines with Task and HF_URL overridden by the catalog entry of their Model.
SELECT u.usage_id, u.ingested_at, u.Model,
       coalesce(c.Task, u.Task) AS Task,
       coalesce(c.HF_URL, u.HF_URL) AS HF_URL
FROM usage_daily u
LEFT JOIN model_catalog c ON u.Model = c.Model
