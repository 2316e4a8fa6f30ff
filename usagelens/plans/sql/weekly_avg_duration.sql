WITH w AS (SELECT CAST(date_trunc('week', ts) + INTERVAL 6 DAY AS DATE) AS week_end, avg(duration) AS a
           FROM entries WHERE ts IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(g AS DATE) AS week_end
        FROM (SELECT min(week_end) AS lo, max(week_end) AS hi FROM w) b, generate_series(b.lo, b.hi, INTERVAL 7 DAY) t(g))
SELECT cal.week_end, w.a AS avg_duration FROM cal LEFT JOIN w ON cal.week_end = w.week_end
