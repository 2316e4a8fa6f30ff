SELECT manager, CAST(row_number() OVER (PARTITION BY manager ORDER BY n_entries DESC, ai_tool) AS INTEGER) AS rank,
       ai_tool, n_entries
FROM (SELECT manager, ai_tool, count(*) AS n_entries FROM entries
      WHERE manager IS NOT NULL AND ai_tool IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 3
