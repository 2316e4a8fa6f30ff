WITH w AS (SELECT *, date_trunc('week', ts - INTERVAL 8 HOUR) + INTERVAL 7 DAY + INTERVAL 8 HOUR AS window_end
           FROM entries WHERE ts IS NOT NULL)
SELECT window_end, 'total_entries' AS panel, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS DOUBLE) AS value
FROM w GROUP BY window_end
UNION ALL
SELECT window_end, 'avg_duration', NULL, avg(duration) FROM w GROUP BY window_end
UNION ALL
SELECT window_end, 'avg_duration_per_tool', ai_tool, avg(duration) FROM w WHERE ai_tool IS NOT NULL GROUP BY window_end, ai_tool
UNION ALL
SELECT window_end, 'total_duration_per_tool', ai_tool, CAST(coalesce(sum(duration), 0) AS DOUBLE)
FROM w WHERE ai_tool IS NOT NULL GROUP BY window_end, ai_tool
UNION ALL
SELECT window_end, 'purpose_distribution', purpose, CAST(count(*) AS DOUBLE) FROM w WHERE purpose IS NOT NULL GROUP BY window_end, purpose
UNION ALL
SELECT window_end, 'purpose_share', purpose, count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY window_end)
FROM w WHERE purpose IS NOT NULL GROUP BY window_end, purpose
