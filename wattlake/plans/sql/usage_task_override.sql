-- One conditional assignment: Task of one deployment's lines set to a label.
SELECT usage_id, ingested_at, Model,
       CASE WHEN Model = 'orca-chat-70b-128k' THEN 'Text_Generation' ELSE Task END AS Task
FROM usage_daily
