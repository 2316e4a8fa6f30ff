WITH cal AS (SELECT CAST(g AS DATE) AS day
             FROM generate_series(DATE '2025-07-07', DATE '2025-12-28', INTERVAL 1 DAY) t(g))
SELECT cal.day, count(e.entry_id) AS n_entries_7d
FROM cal LEFT JOIN entries e
  ON CAST(e.ts AS DATE) BETWEEN cal.day - INTERVAL 6 DAY AND cal.day
GROUP BY cal.day
