-- Deployed model names without a catalog entry, with line and record counts.
SELECT u.Model, count(*) AS n_lines, count(DISTINCT u.usage_id) AS n_usage_ids
FROM usage_daily u
WHERE NOT EXISTS (SELECT 1 FROM model_catalog c WHERE c.Model = u.Model)
GROUP BY u.Model
