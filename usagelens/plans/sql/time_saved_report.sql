WITH b AS (SELECT *, CAST(time_without_ai AS BIGINT) AS without_ai FROM entries
           WHERE duration IS NOT NULL AND time_without_ai IS NOT NULL)
SELECT 'overall' AS panel, CAST(NULL AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, count(*) AS n_tasks,
       avg(without_ai) AS avg_without_ai, avg(duration) AS avg_duration,
       avg(without_ai - duration) AS avg_time_saved
FROM b HAVING count(*) > 0
UNION ALL
SELECT 'tool', ai_tool, NULL, count(*), avg(without_ai), avg(duration), avg(without_ai - duration) FROM b
WHERE ai_tool IS NOT NULL GROUP BY ai_tool
UNION ALL
SELECT 'purpose_tool', purpose, ai_tool, count(*), avg(without_ai), avg(duration), avg(without_ai - duration) FROM b
WHERE purpose IS NOT NULL AND ai_tool IS NOT NULL GROUP BY purpose, ai_tool
UNION ALL
SELECT 'complexity_impact', task_complexity, workflow_impact, count(*), avg(without_ai), avg(duration), avg(without_ai - duration) FROM b
WHERE task_complexity IS NOT NULL AND workflow_impact IS NOT NULL GROUP BY task_complexity, workflow_impact
UNION ALL
SELECT 'satisfaction', CAST(satisfaction AS VARCHAR), NULL, count(*), avg(without_ai), avg(duration), avg(without_ai - duration) FROM b
WHERE satisfaction IS NOT NULL GROUP BY satisfaction
