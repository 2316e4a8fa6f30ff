SELECT 'task_complexity' AS field, task_complexity AS value, count(*) AS n_entries
FROM entries WHERE task_complexity IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'workflow_impact', workflow_impact, count(*) FROM entries WHERE workflow_impact IS NOT NULL GROUP BY 2
