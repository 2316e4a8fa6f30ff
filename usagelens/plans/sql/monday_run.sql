WITH log AS (SELECT * FROM ({apply_change_batch})),
recent AS (SELECT * FROM log WHERE ts >= TIMESTAMP '2025-12-22 08:00:00'),
s AS (
  SELECT TRUE AS overall, CAST(NULL AS VARCHAR) AS scope, ai_tool, purpose, duration FROM recent
  UNION ALL
  SELECT FALSE, manager, ai_tool, purpose, duration FROM recent WHERE manager IS NOT NULL
),
f AS (
  SELECT overall, scope, 'total_entries' AS panel, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS DOUBLE) AS value
  FROM s GROUP BY overall, scope
  UNION ALL
  SELECT overall, scope, 'avg_duration', NULL, avg(duration) FROM s GROUP BY overall, scope
  UNION ALL
  SELECT overall, scope, 'avg_duration_per_tool', ai_tool, avg(duration)
  FROM s WHERE ai_tool IS NOT NULL GROUP BY overall, scope, ai_tool
  UNION ALL
  SELECT overall, scope, 'total_duration_per_tool', ai_tool, CAST(coalesce(sum(duration), 0) AS DOUBLE)
  FROM s WHERE ai_tool IS NOT NULL GROUP BY overall, scope, ai_tool
  UNION ALL
  SELECT overall, scope, 'purpose_distribution', purpose, CAST(count(*) AS DOUBLE)
  FROM s WHERE purpose IS NOT NULL GROUP BY overall, scope, purpose
  UNION ALL
  SELECT overall, scope, 'purpose_share', purpose, count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY overall, scope)
  FROM s WHERE purpose IS NOT NULL GROUP BY overall, scope, purpose
)
SELECT scope, panel, key, value FROM f
