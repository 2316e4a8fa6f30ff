SELECT manager, ai_tool, CAST(median(duration) AS DOUBLE) AS value
FROM entries WHERE manager IS NOT NULL AND ai_tool IS NOT NULL AND duration IS NOT NULL
GROUP BY manager, ai_tool
