SELECT entry_id, name, manager, ai_tool, purpose, duration, result_outcome, notes, ts,
       task_complexity, workflow_impact, satisfaction, time_without_ai
FROM entries
