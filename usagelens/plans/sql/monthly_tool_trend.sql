SELECT CAST(date_trunc('month', ts) AS DATE) AS month, ai_tool, count(*) AS n_entries,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration, count(DISTINCT name) AS n_users
FROM entries WHERE ts IS NOT NULL AND ai_tool IS NOT NULL GROUP BY 1, 2
