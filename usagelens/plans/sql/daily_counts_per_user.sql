WITH d AS (SELECT name, CAST(ts AS DATE) AS day, count(*) AS n FROM entries
           WHERE name IS NOT NULL AND ts >= TIMESTAMP '2025-07-07 00:00:00' AND ts < TIMESTAMP '2025-12-29 00:00:00'
           GROUP BY 1, 2),
cal AS (SELECT b.name, CAST(g AS DATE) AS day
        FROM (SELECT name, min(day) AS lo, max(day) AS hi FROM d GROUP BY name) b,
             generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(g))
SELECT cal.name, cal.day, coalesce(d.n, 0) AS n_entries FROM cal LEFT JOIN d ON cal.name = d.name AND cal.day = d.day
