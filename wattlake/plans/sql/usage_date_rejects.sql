-- Usage lines whose Date text is present but does not parse.
SELECT usage_id, ingested_at, export_file, Date AS Date_text
FROM usage_daily
WHERE NOT (Date IS NULL OR Date IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))
  AND (CASE WHEN regexp_matches(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$') THEN TRY_CAST(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 1) || '-' || lpad(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 3), 2, '0') || ' ' || coalesce(nullif(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 4), ''), '00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 5), ''), '00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 6), ''), '00') || '.' || rpad(regexp_extract(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 7), 6, '0') AS TIMESTAMP) END) IS NULL
