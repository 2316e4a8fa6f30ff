SELECT ai_tool, CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration
FROM entries WHERE ai_tool IS NOT NULL GROUP BY ai_tool
