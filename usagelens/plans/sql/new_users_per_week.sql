WITH f AS (SELECT name, min(ts) AS first_ts FROM entries WHERE ts IS NOT NULL AND name IS NOT NULL GROUP BY name),
w AS (SELECT CAST(date_trunc('week', first_ts) + INTERVAL 6 DAY AS DATE) AS week_end, count(*) AS n_new_users
      FROM f GROUP BY 1)
SELECT week_end, n_new_users, CAST(sum(n_new_users) OVER (ORDER BY week_end) AS BIGINT) AS cumulative_users FROM w
