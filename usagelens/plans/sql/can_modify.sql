WITH r AS (SELECT 'edit' AS kind, req_id, entry_id, actor FROM edit_requests
           UNION ALL SELECT 'delete', req_id, entry_id, actor FROM delete_requests)
SELECT r.kind, r.req_id,
       coalesce(e.entry_id IS NOT NULL AND coalesce(trim(r.actor, {WS}), '') <> ''
                AND coalesce(trim(e.name, {WS}), '') <> ''
                AND lower(trim(r.actor, {WS})) = lower(trim(e.name, {WS})), false) AS allowed
FROM r LEFT JOIN entries e ON r.entry_id = e.entry_id
