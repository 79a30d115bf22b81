-- Latest monthly score folder and whether one exists for February 2026 (the as-of month).
WITH m AS (
  SELECT folder, '20' || regexp_extract(folder, '^energy_score_data_(0[1-9]|1[0-2])_([0-9]{2})$', 2) || '-' || regexp_extract(folder, '^energy_score_data_(0[1-9]|1[0-2])_([0-9]{2})$', 1) AS month
  FROM score_files
  WHERE regexp_matches(folder, '^energy_score_data_(0[1-9]|1[0-2])_([0-9]{2})$') AND file_name LIKE '%.csv' AND NOT starts_with(file_name, '.')
)
SELECT max_by(folder, month) AS latest_folder, max(month) AS latest_month,
       coalesce(bool_or(month = '2026-02'), false) AS has_as_of_folder
FROM m
