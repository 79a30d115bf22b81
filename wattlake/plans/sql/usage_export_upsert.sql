-- One current row per usage_id: its line with the greatest ingested_at.
SELECT * FROM usage_daily
QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY ingested_at DESC) = 1
