WITH choices AS (SELECT * FROM ({choice_lists})),
d AS (
  SELECT r.req_id, r.new_entry_id, r.actor, r.requested_at, e.entry_id IS NOT NULL AS present, e.name AS owner,
         coalesce(c.name, e.name) AS name,
         CASE WHEN c.manager IS NOT NULL THEN coalesce(c.manager[1], '')
              WHEN e.manager IN (SELECT choice FROM choices WHERE kind = 'manager') THEN e.manager ELSE '' END AS manager,
         CASE WHEN c.ai_tool IS NOT NULL THEN coalesce(c.ai_tool[1], '')
              WHEN e.ai_tool IN (SELECT choice FROM choices WHERE kind = 'tool') THEN e.ai_tool ELSE '' END AS ai_tool,
         CASE WHEN c.purpose IS NOT NULL THEN coalesce(c.purpose[1], '')
              WHEN e.purpose IN (SELECT choice FROM choices WHERE kind = 'purpose') THEN e.purpose ELSE '' END AS purpose,
         coalesce(c.duration, e.duration) AS duration, coalesce(c.result_outcome, e.result_outcome) AS result_outcome,
         coalesce(c.notes, e.notes) AS notes
  FROM duplicate_requests r LEFT JOIN entries e ON r.entry_id = e.entry_id LEFT JOIN draft_changes c ON r.req_id = c.req_id
), v AS (
  SELECT *, CASE WHEN coalesce(trim(name, {WS}), '') = '' OR trim(manager, {WS}) = '' OR trim(ai_tool, {WS}) = ''
                      OR trim(purpose, {WS}) = '' OR coalesce(trim(result_outcome, {WS}), '') = '' THEN 'missing_field'
                 WHEN duration IS NULL OR duration <= 0 THEN 'bad_duration' END AS err,
            CASE WHEN NOT present THEN 'unknown_entry'
                 WHEN actor IS NULL OR owner IS NULL OR actor <> owner THEN 'not_owner' END AS pre
  FROM d
), s AS (SELECT *, coalesce(pre, CASE WHEN err IS NOT NULL THEN 'invalid' ELSE 'created' END) AS status FROM v)
SELECT req_id, new_entry_id, status, CASE WHEN status = 'invalid' THEN err END AS error,
       CASE WHEN status IN ('created', 'invalid') THEN name END AS name,
       CASE WHEN status IN ('created', 'invalid') THEN manager END AS manager,
       CASE WHEN status IN ('created', 'invalid') THEN ai_tool END AS ai_tool,
       CASE WHEN status IN ('created', 'invalid') THEN purpose END AS purpose,
       CASE WHEN status IN ('created', 'invalid') THEN duration END AS duration,
       CASE WHEN status IN ('created', 'invalid') THEN result_outcome END AS result_outcome,
       CASE WHEN status IN ('created', 'invalid') THEN notes END AS notes,
       CASE WHEN status = 'created' THEN requested_at END AS ts
FROM s
