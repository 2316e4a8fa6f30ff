SELECT entry_id, name, manager, ai_tool, purpose, duration, result_outcome, notes, ts,
       CAST(date_trunc('month', ts) AS DATE) AS month
FROM entries
