SELECT entry_id, error IS NULL AS is_valid, error
FROM (SELECT entry_id,
             CASE WHEN coalesce(trim(name, {WS}), '') = '' OR coalesce(trim(manager, {WS}), '') = ''
                       OR coalesce(trim(ai_tool, {WS}), '') = '' OR coalesce(trim(purpose, {WS}), '') = ''
                       OR coalesce(trim(result_outcome, {WS}), '') = '' THEN 'missing_field'
                  WHEN duration IS NULL OR duration <= 0 THEN 'bad_duration' END AS error
      FROM entries)
