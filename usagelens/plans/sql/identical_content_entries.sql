SELECT entry_id, group_id, group_size
FROM (SELECT entry_id,
             min(entry_id) OVER (PARTITION BY name, manager, ai_tool, purpose, duration, result_outcome, notes) AS group_id,
             count(*) OVER (PARTITION BY name, manager, ai_tool, purpose, duration, result_outcome, notes) AS group_size
      FROM entries)
WHERE group_size > 1
