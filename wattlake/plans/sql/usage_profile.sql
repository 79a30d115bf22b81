-- Shape of the usage table: one row per column with row and column counts.
SELECT CAST(p.position AS INTEGER) AS position, p.column_name, n.n_rows, CAST(14 AS INTEGER) AS n_columns
FROM (VALUES (0, 'usage_id'), (1, 'Date'), (2, 'Model'), (3, 'Task'), (4, 'HF_URL'), (5, 'app_id'), (6, 'user_ref'), (7, 'requests'), (8, 'prompt_tokens'), (9, 'completion_tokens'), (10, 'audio_seconds'), (11, 'latency_ms'), (12, 'export_file'), (13, 'ingested_at')) AS p(position, column_name),
     (SELECT count(*) AS n_rows FROM usage_daily) AS n
