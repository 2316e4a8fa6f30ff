SELECT manager, count(duration) AS n_tasks, avg(duration) AS avg_duration
FROM entries WHERE manager IS NOT NULL GROUP BY manager
