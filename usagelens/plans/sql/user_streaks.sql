WITH d AS (SELECT DISTINCT name, CAST(ts AS DATE) AS day FROM entries WHERE name IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT name, day, day - CAST(row_number() OVER (PARTITION BY name ORDER BY day) AS INTEGER) AS grp FROM d),
r AS (SELECT name, grp, count(*) AS len, max(day) AS run_end FROM g GROUP BY name, grp)
SELECT name, CAST(max(len) AS INTEGER) AS longest_streak, arg_max(run_end, len * 100000000 + epoch(run_end) / 86400) AS streak_end
FROM r GROUP BY name
