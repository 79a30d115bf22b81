-- Selected files of every monthly score folder with their task type.
SELECT file_id, folder, file_name, regexp_replace(file_name, '\.[^.]*$', '') AS type
FROM score_files
WHERE regexp_matches(folder, '^energy_score_data_(0[1-9]|1[0-2])_([0-9]{2})$') AND file_name LIKE '%.csv' AND NOT starts_with(file_name, '.')
