WITH first_arrival AS (SELECT entry_id, min(arrived_at) AS arrived_at FROM log_arrivals GROUP BY entry_id),
a AS (
  SELECT date_trunc('week', arrived_at - INTERVAL 8 HOUR) + INTERVAL 7 DAY + INTERVAL 8 HOUR AS run_at,
         CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n_added
  FROM entries e LEFT JOIN first_arrival f ON e.entry_id = f.entry_id GROUP BY 1, 2
)
SELECT run_at, month, n_added,
       CAST(sum(n_added) OVER (PARTITION BY month ORDER BY run_at NULLS FIRST) AS BIGINT) AS n_stored
FROM a
