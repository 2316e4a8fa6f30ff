WITH s AS (
  SELECT entry_id, name, coalesce(manager[1], '') AS manager, coalesce(ai_tool[1], '') AS ai_tool,
         coalesce(purpose[1], '') AS purpose, duration, result_outcome, notes, submitted_at AS ts
  FROM (SELECT DISTINCT * FROM submissions)
)
SELECT entry_id, name, manager, ai_tool, purpose, duration, result_outcome, notes, ts FROM entries
UNION ALL
SELECT * FROM s
WHERE coalesce(trim(name, {WS}), '') <> '' AND trim(manager, {WS}) <> '' AND trim(ai_tool, {WS}) <> ''
  AND trim(purpose, {WS}) <> '' AND coalesce(trim(result_outcome, {WS}), '') <> '' AND duration > 0
