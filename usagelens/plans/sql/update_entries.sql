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
)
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
