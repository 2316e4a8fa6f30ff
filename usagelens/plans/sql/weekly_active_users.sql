SELECT CAST(date_trunc('week', ts) + INTERVAL 6 DAY AS DATE) AS week_end, count(DISTINCT name) AS n_users,
       count(*) AS n_entries
FROM entries WHERE ts IS NOT NULL AND name IS NOT NULL GROUP BY 1
