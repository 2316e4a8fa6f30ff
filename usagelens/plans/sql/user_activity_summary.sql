SELECT name, count(*) AS n_entries, count(duration) AS n_tasks,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(ts AS DATE)) AS active_days, count(DISTINCT ai_tool) AS n_tools
FROM entries WHERE name IS NOT NULL GROUP BY name
