SELECT entry_id, name, manager, ai_tool, purpose, duration, result_outcome, notes,
       CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?')
            THEN try_cast(regexp_replace(ts, '(?:Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS ts,
       CASE try_cast(regexp_extract(trim(task_complexity, {WS}), '^\+?(\d{1,9})(?:\.0*)?$', 1) AS INTEGER)
            WHEN 1 THEN 'Easy' WHEN 2 THEN 'Medium' WHEN 3 THEN 'Hard'
            ELSE task_complexity END AS task_complexity,
       CASE try_cast(regexp_extract(trim(workflow_impact, {WS}), '^\+?(\d{1,9})(?:\.0*)?$', 1) AS INTEGER)
            WHEN 1 THEN 'Little to none' WHEN 2 THEN 'Minor improvement'
            WHEN 3 THEN 'Moderate improvement' WHEN 4 THEN 'Considerable improvement'
            WHEN 5 THEN 'Significant improvement'
            ELSE workflow_impact END AS workflow_impact,
       satisfaction, time_without_ai, ts AS ts_text
FROM (SELECT DISTINCT * FROM usage_log)
