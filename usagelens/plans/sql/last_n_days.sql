SELECT entry_id, name, manager, ai_tool, purpose, duration, result_outcome, notes, ts
FROM entries WHERE ts >= TIMESTAMP '2025-12-22 08:00:00'
