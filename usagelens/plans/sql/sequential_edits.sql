WITH RECURSIVE reqs AS (
  SELECT r.entry_id, r.actor, r.name, coalesce(r.manager[1], '') AS manager,
         coalesce(r.ai_tool[1], '') AS ai_tool, coalesce(r.purpose[1], '') AS purpose,
         r.duration, r.result_outcome, r.notes,
         row_number() OVER (PARTITION BY r.entry_id ORDER BY r.seq, r.req_id) AS step
  FROM edit_requests r WHERE r.entry_id IN (SELECT entry_id FROM entries)
),
replay(entry_id, step, name, manager, ai_tool, purpose, duration, result_outcome, notes) AS (
  SELECT entry_id, 0, name, manager, ai_tool, purpose, duration, result_outcome, notes
  FROM entries WHERE entry_id IN (SELECT entry_id FROM reqs)
  UNION ALL
  SELECT s.entry_id, s.step + 1,
         CASE WHEN ok THEN q.name ELSE s.name END, CASE WHEN ok THEN q.manager ELSE s.manager END,
         CASE WHEN ok THEN q.ai_tool ELSE s.ai_tool END, CASE WHEN ok THEN q.purpose ELSE s.purpose END,
         CASE WHEN ok THEN q.duration ELSE s.duration END,
         CASE WHEN ok THEN q.result_outcome ELSE s.result_outcome END,
         CASE WHEN ok THEN q.notes ELSE s.notes END
  FROM replay s JOIN reqs q ON q.entry_id = s.entry_id AND q.step = s.step + 1,
       LATERAL (SELECT coalesce(trim(q.actor, {WS}), '') <> '' AND coalesce(trim(s.name, {WS}), '') <> ''
                       AND lower(trim(q.actor, {WS})) = lower(trim(s.name, {WS}))
                       AND coalesce(trim(q.name, {WS}), '') <> '' AND trim(q.manager, {WS}) <> ''
                       AND trim(q.ai_tool, {WS}) <> '' AND trim(q.purpose, {WS}) <> ''
                       AND coalesce(trim(q.result_outcome, {WS}), '') <> '' AND coalesce(q.duration > 0, false)
                       AS ok) v
),
final AS (SELECT * FROM replay QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY step DESC) = 1)
SELECT e.entry_id,
       CASE WHEN f.entry_id IS NULL THEN e.name ELSE f.name END AS name,
       CASE WHEN f.entry_id IS NULL THEN e.manager ELSE f.manager END AS manager,
       CASE WHEN f.entry_id IS NULL THEN e.ai_tool ELSE f.ai_tool END AS ai_tool,
       CASE WHEN f.entry_id IS NULL THEN e.purpose ELSE f.purpose END AS purpose,
       CASE WHEN f.entry_id IS NULL THEN e.duration ELSE f.duration END AS duration,
       CASE WHEN f.entry_id IS NULL THEN e.result_outcome ELSE f.result_outcome END AS result_outcome,
       CASE WHEN f.entry_id IS NULL THEN e.notes ELSE f.notes END AS notes,
       e.ts
FROM entries e LEFT JOIN final f ON e.entry_id = f.entry_id
