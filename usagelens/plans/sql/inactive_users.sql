SELECT name, max(ts) AS last_ts FROM entries WHERE name IS NOT NULL AND ts IS NOT NULL
GROUP BY name HAVING max(ts) < TIMESTAMP '2025-12-22 08:00:00'
