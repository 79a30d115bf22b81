-- Inferred type and missing-cell count of every energy column.
SELECT CAST(position AS INTEGER) AS position, column_name, inferred_type, n_missing FROM (
SELECT 0 AS position, 'reading_id' AS column_name, 'bigint' AS inferred_type, count(*) FILTER (WHERE reading_id IS NULL) AS n_missing FROM energy_readings
UNION ALL
SELECT 1 AS position, 'site' AS column_name, CASE WHEN count(*) FILTER (WHERE NOT (site IS NULL OR site IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) = 0 THEN 'string' WHEN count(*) FILTER (WHERE NOT (site IS NULL OR site IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND (CASE WHEN regexp_matches(site, '^[+-]?[0-9]+$') THEN TRY_CAST(site AS BIGINT) END) IS NOT NULL) = count(*) FILTER (WHERE NOT (site IS NULL OR site IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'bigint' WHEN count(*) FILTER (WHERE NOT (site IS NULL OR site IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND regexp_matches(site, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) = count(*) FILTER (WHERE NOT (site IS NULL OR site IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'double' WHEN count(*) FILTER (WHERE NOT (site IS NULL OR site IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND site IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = count(*) FILTER (WHERE NOT (site IS NULL OR site IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE (site IS NULL OR site IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS n_missing FROM energy_readings
UNION ALL
SELECT 2 AS position, 'node' AS column_name, CASE WHEN count(*) FILTER (WHERE NOT (node IS NULL OR node IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) = 0 THEN 'string' WHEN count(*) FILTER (WHERE NOT (node IS NULL OR node IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND (CASE WHEN regexp_matches(node, '^[+-]?[0-9]+$') THEN TRY_CAST(node AS BIGINT) END) IS NOT NULL) = count(*) FILTER (WHERE NOT (node IS NULL OR node IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'bigint' WHEN count(*) FILTER (WHERE NOT (node IS NULL OR node IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND regexp_matches(node, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) = count(*) FILTER (WHERE NOT (node IS NULL OR node IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'double' WHEN count(*) FILTER (WHERE NOT (node IS NULL OR node IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND node IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = count(*) FILTER (WHERE NOT (node IS NULL OR node IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE (node IS NULL OR node IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS n_missing FROM energy_readings
UNION ALL
SELECT 3 AS position, 'ts' AS column_name, CASE WHEN count(*) FILTER (WHERE NOT (ts IS NULL OR ts IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) = 0 THEN 'string' WHEN count(*) FILTER (WHERE NOT (ts IS NULL OR ts IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND (CASE WHEN regexp_matches(ts, '^[+-]?[0-9]+$') THEN TRY_CAST(ts AS BIGINT) END) IS NOT NULL) = count(*) FILTER (WHERE NOT (ts IS NULL OR ts IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'bigint' WHEN count(*) FILTER (WHERE NOT (ts IS NULL OR ts IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND regexp_matches(ts, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) = count(*) FILTER (WHERE NOT (ts IS NULL OR ts IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'double' WHEN count(*) FILTER (WHERE NOT (ts IS NULL OR ts IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND ts IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = count(*) FILTER (WHERE NOT (ts IS NULL OR ts IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE (ts IS NULL OR ts IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS n_missing FROM energy_readings
UNION ALL
SELECT 4 AS position, 'gpu_power_w' AS column_name, CASE WHEN count(*) FILTER (WHERE NOT (gpu_power_w IS NULL OR gpu_power_w IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) = 0 THEN 'string' WHEN count(*) FILTER (WHERE NOT (gpu_power_w IS NULL OR gpu_power_w IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND (CASE WHEN regexp_matches(gpu_power_w, '^[+-]?[0-9]+$') THEN TRY_CAST(gpu_power_w AS BIGINT) END) IS NOT NULL) = count(*) FILTER (WHERE NOT (gpu_power_w IS NULL OR gpu_power_w IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'bigint' WHEN count(*) FILTER (WHERE NOT (gpu_power_w IS NULL OR gpu_power_w IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND regexp_matches(gpu_power_w, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) = count(*) FILTER (WHERE NOT (gpu_power_w IS NULL OR gpu_power_w IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'double' WHEN count(*) FILTER (WHERE NOT (gpu_power_w IS NULL OR gpu_power_w IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND gpu_power_w IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = count(*) FILTER (WHERE NOT (gpu_power_w IS NULL OR gpu_power_w IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE (gpu_power_w IS NULL OR gpu_power_w IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS n_missing FROM energy_readings
UNION ALL
SELECT 5 AS position, 'energy_kwh' AS column_name, CASE WHEN count(*) FILTER (WHERE NOT (energy_kwh IS NULL OR energy_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) = 0 THEN 'string' WHEN count(*) FILTER (WHERE NOT (energy_kwh IS NULL OR energy_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND (CASE WHEN regexp_matches(energy_kwh, '^[+-]?[0-9]+$') THEN TRY_CAST(energy_kwh AS BIGINT) END) IS NOT NULL) = count(*) FILTER (WHERE NOT (energy_kwh IS NULL OR energy_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'bigint' WHEN count(*) FILTER (WHERE NOT (energy_kwh IS NULL OR energy_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND regexp_matches(energy_kwh, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) = count(*) FILTER (WHERE NOT (energy_kwh IS NULL OR energy_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'double' WHEN count(*) FILTER (WHERE NOT (energy_kwh IS NULL OR energy_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND energy_kwh IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = count(*) FILTER (WHERE NOT (energy_kwh IS NULL OR energy_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE (energy_kwh IS NULL OR energy_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS n_missing FROM energy_readings
UNION ALL
SELECT 6 AS position, 'pue' AS column_name, CASE WHEN count(*) FILTER (WHERE NOT (pue IS NULL OR pue IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) = 0 THEN 'string' WHEN count(*) FILTER (WHERE NOT (pue IS NULL OR pue IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND (CASE WHEN regexp_matches(pue, '^[+-]?[0-9]+$') THEN TRY_CAST(pue AS BIGINT) END) IS NOT NULL) = count(*) FILTER (WHERE NOT (pue IS NULL OR pue IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'bigint' WHEN count(*) FILTER (WHERE NOT (pue IS NULL OR pue IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND regexp_matches(pue, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) = count(*) FILTER (WHERE NOT (pue IS NULL OR pue IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'double' WHEN count(*) FILTER (WHERE NOT (pue IS NULL OR pue IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND pue IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = count(*) FILTER (WHERE NOT (pue IS NULL OR pue IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE (pue IS NULL OR pue IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS n_missing FROM energy_readings
UNION ALL
SELECT 7 AS position, 'carbon_g_per_kwh' AS column_name, CASE WHEN count(*) FILTER (WHERE NOT (carbon_g_per_kwh IS NULL OR carbon_g_per_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) = 0 THEN 'string' WHEN count(*) FILTER (WHERE NOT (carbon_g_per_kwh IS NULL OR carbon_g_per_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND (CASE WHEN regexp_matches(carbon_g_per_kwh, '^[+-]?[0-9]+$') THEN TRY_CAST(carbon_g_per_kwh AS BIGINT) END) IS NOT NULL) = count(*) FILTER (WHERE NOT (carbon_g_per_kwh IS NULL OR carbon_g_per_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'bigint' WHEN count(*) FILTER (WHERE NOT (carbon_g_per_kwh IS NULL OR carbon_g_per_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND regexp_matches(carbon_g_per_kwh, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) = count(*) FILTER (WHERE NOT (carbon_g_per_kwh IS NULL OR carbon_g_per_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'double' WHEN count(*) FILTER (WHERE NOT (carbon_g_per_kwh IS NULL OR carbon_g_per_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND carbon_g_per_kwh IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = count(*) FILTER (WHERE NOT (carbon_g_per_kwh IS NULL OR carbon_g_per_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE (carbon_g_per_kwh IS NULL OR carbon_g_per_kwh IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS n_missing FROM energy_readings
UNION ALL
SELECT 8 AS position, 'renewable' AS column_name, CASE WHEN count(*) FILTER (WHERE NOT (renewable IS NULL OR renewable IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) = 0 THEN 'string' WHEN count(*) FILTER (WHERE NOT (renewable IS NULL OR renewable IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND (CASE WHEN regexp_matches(renewable, '^[+-]?[0-9]+$') THEN TRY_CAST(renewable AS BIGINT) END) IS NOT NULL) = count(*) FILTER (WHERE NOT (renewable IS NULL OR renewable IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'bigint' WHEN count(*) FILTER (WHERE NOT (renewable IS NULL OR renewable IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND regexp_matches(renewable, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) = count(*) FILTER (WHERE NOT (renewable IS NULL OR renewable IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'double' WHEN count(*) FILTER (WHERE NOT (renewable IS NULL OR renewable IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND renewable IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = count(*) FILTER (WHERE NOT (renewable IS NULL OR renewable IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE (renewable IS NULL OR renewable IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS n_missing FROM energy_readings
UNION ALL
SELECT 9 AS position, 'comment' AS column_name, CASE WHEN count(*) FILTER (WHERE NOT (comment IS NULL OR comment IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) = 0 THEN 'string' WHEN count(*) FILTER (WHERE NOT (comment IS NULL OR comment IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND (CASE WHEN regexp_matches(comment, '^[+-]?[0-9]+$') THEN TRY_CAST(comment AS BIGINT) END) IS NOT NULL) = count(*) FILTER (WHERE NOT (comment IS NULL OR comment IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'bigint' WHEN count(*) FILTER (WHERE NOT (comment IS NULL OR comment IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND regexp_matches(comment, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) = count(*) FILTER (WHERE NOT (comment IS NULL OR comment IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'double' WHEN count(*) FILTER (WHERE NOT (comment IS NULL OR comment IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND comment IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = count(*) FILTER (WHERE NOT (comment IS NULL OR comment IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE (comment IS NULL OR comment IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS n_missing FROM energy_readings
)
