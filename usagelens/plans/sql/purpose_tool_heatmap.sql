SELECT purpose, ai_tool, avg(duration) AS avg_duration
FROM entries WHERE purpose IS NOT NULL AND ai_tool IS NOT NULL AND duration IS NOT NULL
GROUP BY purpose, ai_tool
