SELECT rowid AS entry_id, Name AS name, Manager AS manager, AI_Tool AS ai_tool, Purpose AS purpose,
       Duration AS duration, CAST(NULL AS VARCHAR) AS result_outcome, Notes AS notes,
       CAST(NULL AS TIMESTAMP) AS ts,
       CASE try_cast(regexp_extract(trim(Task_Complexity, {WS}), '^\+?(\d{1,9})(?:\.0*)?$', 1) AS INTEGER)
            WHEN 1 THEN 'Easy' WHEN 2 THEN 'Medium' WHEN 3 THEN 'Hard'
            ELSE Task_Complexity END AS task_complexity,
       CASE Workflow_Impact
            WHEN 1 THEN 'Little to none' WHEN 2 THEN 'Minor improvement'
            WHEN 3 THEN 'Moderate improvement' WHEN 4 THEN 'Considerable improvement'
            WHEN 5 THEN 'Significant improvement'
            ELSE CAST(Workflow_Impact AS VARCHAR) END AS workflow_impact,
       CAST(NULL AS INTEGER) AS satisfaction, CAST(NULL AS INTEGER) AS time_without_ai
FROM legacy_entries
