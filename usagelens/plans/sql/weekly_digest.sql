WITH recent AS (SELECT * FROM entries WHERE ts >= TIMESTAMP '2025-12-22 08:00:00')
SELECT 'total_entries' AS panel, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS DOUBLE) AS value
FROM recent HAVING count(*) > 0
UNION ALL
SELECT 'avg_duration', NULL, avg(duration) FROM recent HAVING count(*) > 0
UNION ALL
SELECT 'avg_duration_per_tool', ai_tool, avg(duration) FROM recent WHERE ai_tool IS NOT NULL GROUP BY ai_tool
UNION ALL
SELECT 'total_duration_per_tool', ai_tool, CAST(coalesce(sum(duration), 0) AS DOUBLE)
FROM recent WHERE ai_tool IS NOT NULL GROUP BY ai_tool
UNION ALL
SELECT 'purpose_distribution', purpose, CAST(count(*) AS DOUBLE) FROM recent WHERE purpose IS NOT NULL GROUP BY purpose
UNION ALL
SELECT 'purpose_share', purpose,
       count(*) * 100.0 / (SELECT count(*) FROM recent WHERE purpose IS NOT NULL)
FROM recent WHERE purpose IS NOT NULL GROUP BY purpose
