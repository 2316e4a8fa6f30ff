WITH c AS (
  SELECT r.req_id, r.entry_id, r.seq, e.entry_id IS NOT NULL AS present,
         coalesce(trim(r.actor, {WS}), '') <> '' AND coalesce(trim(e.name, {WS}), '') <> ''
           AND lower(trim(r.actor, {WS})) = lower(trim(e.name, {WS})) AS owner,
         CASE WHEN coalesce(trim(r.name, {WS}), '') = '' OR trim(coalesce(r.manager[1], ''), {WS}) = ''
                   OR trim(coalesce(r.ai_tool[1], ''), {WS}) = '' OR trim(coalesce(r.purpose[1], ''), {WS}) = ''
                   OR coalesce(trim(r.result_outcome, {WS}), '') = '' THEN 'missing_field'
              WHEN r.duration IS NULL OR r.duration <= 0 THEN 'bad_duration' END AS err
  FROM edit_requests r LEFT JOIN entries e ON r.entry_id = e.entry_id
), s AS (
  SELECT *, CASE WHEN NOT present THEN 'unknown_entry' WHEN NOT coalesce(owner, false) THEN 'not_owner'
                 WHEN err IS NOT NULL THEN 'invalid' END AS pre
  FROM c
)
SELECT req_id, entry_id,
       coalesce(pre, CASE WHEN row_number() OVER (PARTITION BY entry_id, pre IS NULL ORDER BY seq DESC, req_id DESC) = 1
                          THEN 'applied' ELSE 'superseded' END) AS status,
       CASE WHEN pre = 'invalid' THEN err END AS error
FROM s
