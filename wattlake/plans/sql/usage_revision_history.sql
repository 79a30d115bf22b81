-- Every version of each usage record with its number and the time at which the next one replaced it.
SELECT *, row_number() OVER w AS version, lead(ingested_at) OVER w AS valid_to
FROM (SELECT DISTINCT * FROM usage_daily)
WINDOW w AS (PARTITION BY usage_id ORDER BY ingested_at)
