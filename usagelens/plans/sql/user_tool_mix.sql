SELECT name, ai_tool, n_entries, n_entries * 1.0 / sum(n_entries) OVER (PARTITION BY name) AS share
FROM (SELECT name, ai_tool, count(*) AS n_entries FROM entries
      WHERE name IS NOT NULL AND ai_tool IS NOT NULL GROUP BY 1, 2)
