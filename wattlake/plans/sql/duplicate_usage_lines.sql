-- Groups of usage lines equal in every column, with their size.
SELECT usage_id, ingested_at, export_file, count(*) AS n_copies
FROM usage_daily
GROUP BY usage_id, Date, Model, Task, HF_URL, app_id, user_ref, requests, prompt_tokens, completion_tokens, audio_seconds, latency_ms, export_file, ingested_at
HAVING count(*) >= 2
