SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_entries,
       avg(duration) AS avg_duration
FROM entries WHERE ts IS NOT NULL GROUP BY 1, 2
