WITH d AS (SELECT CAST(ts AS DATE) AS day, count(*) AS n FROM entries WHERE ts IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(g AS DATE) AS day
        FROM (SELECT min(day) AS lo, max(day) AS hi FROM d) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(g))
SELECT cal.day, coalesce(d.n, 0) AS n_entries FROM cal LEFT JOIN d ON cal.day = d.day
