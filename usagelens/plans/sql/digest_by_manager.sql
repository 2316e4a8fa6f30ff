WITH recent AS (SELECT * FROM entries WHERE ts >= TIMESTAMP '2025-12-22 08:00:00' AND manager IS NOT NULL)
SELECT manager AS scope, 'total_entries' AS panel, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS DOUBLE) AS value
FROM recent GROUP BY manager
UNION ALL
SELECT manager, 'avg_duration', NULL, avg(duration) FROM recent GROUP BY manager
UNION ALL
SELECT manager, 'avg_duration_per_tool', ai_tool, avg(duration) FROM recent WHERE ai_tool IS NOT NULL GROUP BY manager, ai_tool
UNION ALL
SELECT manager, 'total_duration_per_tool', ai_tool, CAST(coalesce(sum(duration), 0) AS DOUBLE)
FROM recent WHERE ai_tool IS NOT NULL GROUP BY manager, ai_tool
UNION ALL
SELECT manager, 'purpose_distribution', purpose, CAST(count(*) AS DOUBLE) FROM recent WHERE purpose IS NOT NULL GROUP BY manager, purpose
UNION ALL
SELECT manager, 'purpose_share', purpose,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY manager)
FROM recent WHERE purpose IS NOT NULL GROUP BY manager, purpose
