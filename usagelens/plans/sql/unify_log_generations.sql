SELECT 'current' AS origin, entry_id, name, manager, ai_tool, purpose, duration, result_outcome, notes, ts,
       task_complexity, workflow_impact, satisfaction, time_without_ai
FROM entries
UNION ALL
SELECT 'legacy', rowid, Name, Manager, AI_Tool, Purpose, Duration, NULL, Notes, NULL,
       CASE try_cast(regexp_extract(trim(Task_Complexity, {WS}), '^\+?(\d{1,9})(?:\.0*)?$', 1) AS INTEGER)
            WHEN 1 THEN 'Easy' WHEN 2 THEN 'Medium' WHEN 3 THEN 'Hard' ELSE Task_Complexity END,
       CASE Workflow_Impact WHEN 1 THEN 'Little to none' WHEN 2 THEN 'Minor improvement'
            WHEN 3 THEN 'Moderate improvement' WHEN 4 THEN 'Considerable improvement'
            WHEN 5 THEN 'Significant improvement' ELSE CAST(Workflow_Impact AS VARCHAR) END,
       NULL, NULL
FROM legacy_entries
