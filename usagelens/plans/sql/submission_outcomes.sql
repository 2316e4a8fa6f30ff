WITH s AS (
  SELECT entry_id, name, coalesce(manager[1], '') AS manager_val, coalesce(ai_tool[1], '') AS ai_tool_val,
         coalesce(purpose[1], '') AS purpose_val, duration, result_outcome
  FROM (SELECT DISTINCT * FROM submissions)
), v AS (
  SELECT *, CASE WHEN coalesce(trim(name, {WS}), '') = '' OR trim(manager_val, {WS}) = ''
                      OR trim(ai_tool_val, {WS}) = '' OR trim(purpose_val, {WS}) = ''
                      OR coalesce(trim(result_outcome, {WS}), '') = '' THEN 'missing_field'
                 WHEN duration IS NULL OR duration <= 0 THEN 'bad_duration' END AS error
  FROM s
)
SELECT entry_id, manager_val, ai_tool_val, purpose_val, error IS NULL AS is_valid, error FROM v
