WITH w AS (SELECT manager, CAST(date_trunc('week', ts) + INTERVAL 6 DAY AS DATE) AS week_end, avg(duration) AS a
           FROM entries
           WHERE manager IS NOT NULL AND ts >= TIMESTAMP '2025-07-07 00:00:00' AND ts < TIMESTAMP '2025-12-29 00:00:00'
           GROUP BY 1, 2),
cal AS (SELECT b.manager, CAST(g AS DATE) AS week_end
        FROM (SELECT manager, min(week_end) AS lo, max(week_end) AS hi FROM w GROUP BY manager) b,
             generate_series(b.lo, b.hi, INTERVAL 7 DAY) t(g))
SELECT cal.manager, cal.week_end, w.a AS avg_duration
FROM cal LEFT JOIN w ON cal.manager = w.manager AND cal.week_end = w.week_end
