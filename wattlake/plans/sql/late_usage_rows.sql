-- Usage lines loaded more than two days after their parsed usage date.
WITH d AS (SELECT usage_id, ingested_at, CASE WHEN regexp_matches(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$') THEN TRY_CAST(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 1) || '-' || lpad(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 3), 2, '0') || ' ' || coalesce(nullif(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 4), ''), '00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 5), ''), '00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 6), ''), '00') || '.' || rpad(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 7), 6, '0') AS TIMESTAMP) END AS Date FROM usage_daily)
SELECT usage_id, Date, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(Date)) / 86400000000.0) AS BIGINT) AS lag_days
FROM d
WHERE Date IS NOT NULL AND ingested_at > Date + INTERVAL 2 DAY
