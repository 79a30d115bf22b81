-- Shape of the energy table: one row per column with row and column counts.
SELECT CAST(p.position AS INTEGER) AS position, p.column_name, n.n_rows, CAST(10 AS INTEGER) AS n_columns
FROM (VALUES (0, 'reading_id'), (1, 'site'), (2, 'node'), (3, 'ts'), (4, 'gpu_power_w'), (5, 'energy_kwh'), (6, 'pue'), (7, 'carbon_g_per_kwh'), (8, 'renewable'), (9, 'comment')) AS p(position, column_name),
     (SELECT count(*) AS n_rows FROM energy_readings) AS n
