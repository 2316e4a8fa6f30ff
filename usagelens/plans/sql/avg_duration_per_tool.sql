SELECT ai_tool, avg(duration) AS avg_duration FROM entries WHERE ai_tool IS NOT NULL GROUP BY ai_tool
