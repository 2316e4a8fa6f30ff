WITH c AS (SELECT CAST(date_trunc('week', ts) + INTERVAL 6 DAY AS DATE) AS week_end, ai_tool, count(*) AS n_entries
           FROM entries WHERE ts IS NOT NULL AND ai_tool IS NOT NULL GROUP BY 1, 2)
SELECT week_end, ai_tool, n_entries, n_entries * 100.0 / sum(n_entries) OVER (PARTITION BY week_end) AS pct FROM c
