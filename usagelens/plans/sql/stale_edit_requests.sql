WITH r AS (
  SELECT 'edit' AS kind, req_id, entry_id, requested_at FROM edit_requests
  UNION ALL
  SELECT 'delete', req_id, entry_id, requested_at FROM delete_requests
)
SELECT r.kind, r.req_id, r.entry_id, count(*) AS n_changes,
       arg_max(c.change, {'at': c.changed_at, 'id': c.change_id}) AS last_change, max(c.changed_at) AS last_changed_at
FROM r JOIN entry_changes c ON r.entry_id = c.entry_id AND r.requested_at < c.changed_at
WHERE c.changed_at < TIMESTAMP '2025-12-29 08:00:00'
GROUP BY r.kind, r.req_id, r.entry_id
