WITH c AS (
  SELECT r.*, lower(trim(r.actor, {WS})) = lower(trim(e.name, {WS})) AND coalesce(trim(r.actor, {WS}), '') <> ''
              AND coalesce(trim(e.name, {WS}), '') <> '' AS owner
  FROM edit_requests r JOIN entries e ON r.entry_id = e.entry_id
), ok AS (
  SELECT * FROM c
  WHERE owner AND coalesce(trim(name, {WS}), '') <> '' AND trim(coalesce(manager[1], ''), {WS}) <> ''
    AND trim(coalesce(ai_tool[1], ''), {WS}) <> '' AND trim(coalesce(purpose[1], ''), {WS}) <> ''
    AND coalesce(trim(result_outcome, {WS}), '') <> '' AND duration > 0
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY seq DESC, req_id DESC) = 1
),
updated AS (
SELECT e.entry_id,
       CASE WHEN ok.req_id IS NULL THEN e.name ELSE ok.name END AS name,
       CASE WHEN ok.req_id IS NULL THEN e.manager ELSE coalesce(ok.manager[1], '') END AS manager,
       CASE WHEN ok.req_id IS NULL THEN e.ai_tool ELSE coalesce(ok.ai_tool[1], '') END AS ai_tool,
       CASE WHEN ok.req_id IS NULL THEN e.purpose ELSE coalesce(ok.purpose[1], '') END AS purpose,
       CASE WHEN ok.req_id IS NULL THEN e.duration ELSE ok.duration END AS duration,
       CASE WHEN ok.req_id IS NULL THEN e.result_outcome ELSE ok.result_outcome END AS result_outcome,
       CASE WHEN ok.req_id IS NULL THEN e.notes ELSE ok.notes END AS notes,
       e.ts
FROM entries e LEFT JOIN ok ON e.entry_id = ok.entry_id
),
choices AS (
SELECT * FROM (WITH s AS (
  SELECT CASE var_name WHEN 'MANAGER_CHOICES' THEN 'manager' WHEN 'TOOL_CHOICES' THEN 'tool'
                       WHEN 'PURPOSE_CHOICES' THEN 'purpose' END AS kind,
         list_filter(list_transform(string_split(var_value, ','), lambda x: trim(x, {WS})), lambda x: x <> '') AS l
  FROM app_settings WHERE var_name IN ('MANAGER_CHOICES', 'TOOL_CHOICES', 'PURPOSE_CHOICES')
)
SELECT kind, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS choice FROM s)
),
d AS (
  SELECT r.req_id, r.new_entry_id, r.actor, r.requested_at, e.entry_id IS NOT NULL AS present,
         e.name, CASE WHEN e.manager IN (SELECT choice FROM choices WHERE kind = 'manager') THEN e.manager ELSE '' END AS manager,
         CASE WHEN e.ai_tool IN (SELECT choice FROM choices WHERE kind = 'tool') THEN e.ai_tool ELSE '' END AS ai_tool,
         CASE WHEN e.purpose IN (SELECT choice FROM choices WHERE kind = 'purpose') THEN e.purpose ELSE '' END AS purpose,
         e.duration, e.result_outcome, e.notes
  FROM duplicate_requests r LEFT JOIN entries e ON r.entry_id = e.entry_id
), v AS (
  SELECT *, CASE WHEN coalesce(trim(name, {WS}), '') = '' OR trim(manager, {WS}) = '' OR trim(ai_tool, {WS}) = ''
                      OR trim(purpose, {WS}) = '' OR coalesce(trim(result_outcome, {WS}), '') = '' THEN 'missing_field'
                 WHEN duration IS NULL OR duration <= 0 THEN 'bad_duration' END AS err,
            CASE WHEN NOT present THEN 'unknown_entry'
                 WHEN actor IS NULL OR actor <> name THEN 'not_owner' END AS pre
  FROM d
), s AS (SELECT *, coalesce(pre, CASE WHEN err IS NOT NULL THEN 'invalid' ELSE 'created' END) AS status FROM v),
dup_out AS (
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
),
gone AS (
  SELECT DISTINCT e.entry_id FROM delete_requests r JOIN entries e ON r.entry_id = e.entry_id
  WHERE coalesce(trim(r.actor, {WS}), '') <> '' AND coalesce(trim(e.name, {WS}), '') <> ''
    AND lower(trim(r.actor, {WS})) = lower(trim(e.name, {WS}))
),
subs AS (
  SELECT entry_id, name, coalesce(manager[1], '') AS manager, coalesce(ai_tool[1], '') AS ai_tool,
         coalesce(purpose[1], '') AS purpose, duration, result_outcome, notes, submitted_at AS ts
  FROM (SELECT DISTINCT * FROM submissions)
),
after AS (
  SELECT * FROM updated WHERE entry_id NOT IN (SELECT entry_id FROM gone)
  UNION ALL
  SELECT * FROM subs
  WHERE coalesce(trim(name, {WS}), '') <> '' AND trim(manager, {WS}) <> '' AND trim(ai_tool, {WS}) <> ''
    AND trim(purpose, {WS}) <> '' AND coalesce(trim(result_outcome, {WS}), '') <> '' AND duration > 0
  UNION ALL
  SELECT new_entry_id, name, manager, ai_tool, purpose, duration, result_outcome, notes, ts
  FROM dup_out WHERE status = 'created'
)
SELECT * FROM after
