-- Row returned by the monthly job: freshness of the enriched usage for February 2026 (the as-of month): every usage
-- line survives the left joins, so the flag is that of the parsed usage dates.
WITH d AS (SELECT CASE WHEN regexp_matches(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$') THEN TRY_CAST(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 1) || '-' || lpad(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 3), 2, '0') || ' ' || coalesce(nullif(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 4), ''), '00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 5), ''), '00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 6), ''), '00') || '.' || rpad(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 7), 6, '0') AS TIMESTAMP) END AS Date FROM usage_daily),
f AS (
  SELECT coalesce(bool_or(coalesce(Date >= TIMESTAMP '2026-02-01 00:00:00' AND Date < TIMESTAMP '2026-03-01 00:00:00', false)), false) AS flag
  FROM d
)
SELECT '2026-02' AS as_of_month, flag AS has_current_month_data,
       CASE WHEN flag THEN NULL ELSE 'Stale data: no row has a Date in 2026-02. Load newer rows into the table that was checked and rerun.' END AS message
FROM f
