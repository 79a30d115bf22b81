-- CSV files a scan of the February 2026 score folder takes.
SELECT file_id, file_name
FROM score_files
WHERE folder = 'energy_score_data_02_26' AND file_name LIKE '%.csv' AND NOT starts_with(file_name, '.')
