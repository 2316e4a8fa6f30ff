SELECT purpose, count(duration) AS n_tasks, avg(duration) AS avg_duration
FROM entries WHERE purpose IS NOT NULL GROUP BY purpose
