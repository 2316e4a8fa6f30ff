SELECT entry_id, name, manager, ai_tool, purpose, duration, result_outcome, notes, ts
FROM entries
WHERE entry_id IN (SELECT entry_id FROM edit_requests UNION SELECT entry_id FROM delete_requests
                   UNION SELECT entry_id FROM duplicate_requests)
