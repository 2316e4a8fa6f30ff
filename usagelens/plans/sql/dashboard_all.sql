WITH e AS (SELECT * FROM entries WHERE 'all' IS NOT NULL),
t AS (SELECT 'all' AS scope, ts, duration FROM e WHERE ts IS NOT NULL ),
d AS (SELECT scope, CAST(ts AS DATE) AS day, count(*) AS n FROM t GROUP BY 1, 2),
cal AS (SELECT b.scope, CAST(g AS DATE) AS day FROM (SELECT scope, min(day) AS lo, max(day) AS hi FROM d GROUP BY scope) b,
        generate_series(b.lo, b.hi, INTERVAL 1 DAY) x(g)),
w AS (SELECT scope, CAST(date_trunc('week', ts) + INTERVAL 6 DAY AS DATE) AS week_end, avg(duration) AS a FROM t GROUP BY 1, 2),
wcal AS (SELECT b.scope, CAST(g AS DATE) AS week_end FROM (SELECT scope, min(week_end) AS lo, max(week_end) AS hi FROM w GROUP BY scope) b,
         generate_series(b.lo, b.hi, INTERVAL 7 DAY) x(g))
SELECT 'all' AS scope, 'purpose_distribution' AS panel, purpose AS key1, CAST(NULL AS VARCHAR) AS key2, 'n_entries' AS metric, CAST(count(*) AS DOUBLE) AS value FROM e WHERE purpose IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT 'all', 'purpose_tool_heatmap', purpose, ai_tool, 'avg_duration', avg(duration) FROM e WHERE purpose IS NOT NULL AND ai_tool IS NOT NULL AND duration IS NOT NULL GROUP BY 1, 3, 4
UNION ALL
SELECT 'all', 'total_duration_per_tool', ai_tool, NULL, 'total_duration', CAST(coalesce(sum(duration), 0) AS DOUBLE) FROM e WHERE ai_tool IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT 'all', 'tool_effectiveness', ai_tool, NULL, 'avg_duration', avg(duration) FROM e WHERE ai_tool IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT 'all', 'tool_effectiveness', ai_tool, NULL, 'n_tasks', CAST(count(duration) AS DOUBLE) FROM e WHERE ai_tool IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT 'all', 'manager_insights', manager, NULL, 'n_tasks', CAST(count(duration) AS DOUBLE) FROM e WHERE manager IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT 'all', 'manager_insights', manager, NULL, 'avg_duration', avg(duration) FROM e WHERE manager IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT 'all', 'purpose_insights', purpose, NULL, 'n_tasks', CAST(count(duration) AS DOUBLE) FROM e WHERE purpose IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT 'all', 'purpose_insights', purpose, NULL, 'avg_duration', avg(duration) FROM e WHERE purpose IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT cal.scope, 'daily_counts', strftime(cal.day, '%Y-%m-%d'), NULL, 'n_entries', CAST(coalesce(d.n, 0) AS DOUBLE) FROM cal LEFT JOIN d ON cal.scope = d.scope AND cal.day = d.day
UNION ALL
SELECT wcal.scope, 'weekly_avg_duration', strftime(wcal.week_end, '%Y-%m-%d'), NULL, 'avg_duration', w.a FROM wcal LEFT JOIN w ON wcal.scope = w.scope AND wcal.week_end = w.week_end
