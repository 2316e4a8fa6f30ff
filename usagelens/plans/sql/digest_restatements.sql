WITH first_arrival AS (SELECT entry_id, min(arrived_at) AS arrived_at FROM log_arrivals GROUP BY entry_id),
w AS (
  SELECT e.*, arrived_at, date_trunc('week', ts - INTERVAL 8 HOUR) + INTERVAL 7 DAY + INTERVAL 8 HOUR AS window_end
  FROM entries e LEFT JOIN first_arrival a ON e.entry_id = a.entry_id WHERE ts IS NOT NULL
),
s AS (SELECT *, 'final' AS state FROM w UNION ALL SELECT *, 'sent' FROM w WHERE arrived_at < window_end),
f AS (
  SELECT state, window_end, 'total_entries' AS panel, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS DOUBLE) AS value
  FROM s GROUP BY state, window_end
  UNION ALL
  SELECT state, window_end, 'avg_duration', NULL, avg(duration) FROM s GROUP BY state, window_end
  UNION ALL
  SELECT state, window_end, 'avg_duration_per_tool', ai_tool, avg(duration)
  FROM s WHERE ai_tool IS NOT NULL GROUP BY state, window_end, ai_tool
  UNION ALL
  SELECT state, window_end, 'total_duration_per_tool', ai_tool, CAST(coalesce(sum(duration), 0) AS DOUBLE)
  FROM s WHERE ai_tool IS NOT NULL GROUP BY state, window_end, ai_tool
  UNION ALL
  SELECT state, window_end, 'purpose_distribution', purpose, CAST(count(*) AS DOUBLE)
  FROM s WHERE purpose IS NOT NULL GROUP BY state, window_end, purpose
  UNION ALL
  SELECT state, window_end, 'purpose_share', purpose, count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY state, window_end)
  FROM s WHERE purpose IS NOT NULL GROUP BY state, window_end, purpose
)
SELECT window_end, panel, key, max(CASE WHEN state = 'sent' THEN value END) AS sent_value,
       max(CASE WHEN state = 'final' THEN value END) AS final_value
FROM f GROUP BY window_end, panel, key
