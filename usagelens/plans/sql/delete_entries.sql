SELECT entry_id, name, manager, ai_tool, purpose, duration, result_outcome, notes, ts
FROM entries e
WHERE NOT EXISTS (SELECT 1 FROM delete_requests r
                  WHERE r.entry_id = e.entry_id AND coalesce(trim(r.actor, {WS}), '') <> ''
                    AND coalesce(trim(e.name, {WS}), '') <> ''
                    AND lower(trim(r.actor, {WS})) = lower(trim(e.name, {WS})))
