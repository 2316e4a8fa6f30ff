WITH w AS (SELECT DISTINCT name, CAST(date_trunc('week', ts) + INTERVAL 6 DAY AS DATE) AS week
           FROM entries WHERE ts IS NOT NULL AND name IS NOT NULL),
c AS (SELECT name, min(week) AS cohort_week FROM w GROUP BY name),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, count(*) AS n_users,
       cohort_size, count(*) / cohort_size AS retention
FROM w JOIN c USING (name) JOIN s USING (cohort_week) GROUP BY cohort_week, week, cohort_size
