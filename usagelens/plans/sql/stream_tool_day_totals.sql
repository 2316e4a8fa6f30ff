SELECT CAST(ts AS DATE) AS day, ai_tool, count(*) AS n_entries, CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration
FROM entries WHERE ts IS NOT NULL AND ai_tool IS NOT NULL GROUP BY 1, 2
