-- ISO parse of the usage Date text, month-first slash dates as a fallback.
SELECT usage_id, ingested_at, Date AS Date_text,
       coalesce(CASE WHEN regexp_matches(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$') THEN TRY_CAST(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 1) || '-' || lpad(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 3), 2, '0') || ' ' || coalesce(nullif(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 4), ''), '00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 5), ''), '00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 6), ''), '00') || '.' || rpad(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 7), 6, '0') AS TIMESTAMP) END,
                CASE WHEN regexp_matches(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$') THEN TRY_CAST(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') AS TIMESTAMP) END) AS Date
FROM usage_daily
