SELECT r.req_id, r.entry_id,
       CASE WHEN e.entry_id IS NULL THEN 'unknown_entry'
            WHEN coalesce(trim(r.actor, {WS}), '') = '' OR coalesce(trim(e.name, {WS}), '') = ''
                 OR lower(trim(r.actor, {WS})) <> lower(trim(e.name, {WS})) THEN 'not_owner'
            ELSE 'deleted' END AS status
FROM delete_requests r LEFT JOIN entries e ON r.entry_id = e.entry_id
