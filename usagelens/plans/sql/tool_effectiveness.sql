SELECT ai_tool, avg(duration) AS avg_duration, count(duration) AS n_tasks
FROM entries WHERE ai_tool IS NOT NULL GROUP BY ai_tool
