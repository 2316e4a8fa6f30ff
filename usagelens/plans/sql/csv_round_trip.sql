SELECT entry_id, name, manager, ai_tool, purpose, duration, result_outcome, notes, ts FROM entries
