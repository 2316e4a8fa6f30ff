SELECT 'total_entries' AS panel, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS DOUBLE) AS value
FROM entries HAVING count(*) > 0
UNION ALL
SELECT 'avg_duration', NULL, avg(duration) FROM entries HAVING count(*) > 0
UNION ALL
SELECT 'avg_duration_per_tool', ai_tool, avg(duration) FROM entries WHERE ai_tool IS NOT NULL GROUP BY ai_tool
UNION ALL
SELECT 'total_duration_per_tool', ai_tool, CAST(coalesce(sum(duration), 0) AS DOUBLE)
FROM entries WHERE ai_tool IS NOT NULL GROUP BY ai_tool
UNION ALL
SELECT 'purpose_distribution', purpose, CAST(count(*) AS DOUBLE) FROM entries WHERE purpose IS NOT NULL GROUP BY purpose
