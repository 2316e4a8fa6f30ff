WITH choices AS (SELECT * FROM ({choice_lists})),
v AS (
  SELECT 'name' AS col, name AS value FROM entries
  UNION ALL SELECT 'manager', manager FROM entries
  UNION ALL SELECT 'tool', ai_tool FROM entries
  UNION ALL SELECT 'purpose', purpose FROM entries
),
n AS (
  SELECT col, lower(trim(value, {WS})) AS variant, trim(value, {WS}) AS spelling, count(*) AS n
  FROM v WHERE value IS NOT NULL GROUP BY ALL
),
most AS (
  SELECT col, variant, spelling FROM n
  QUALIFY row_number() OVER (PARTITION BY col, variant ORDER BY n DESC, spelling) = 1
),
chosen AS (SELECT kind, lower(trim(choice, {WS})) AS variant, min(choice) AS choice FROM choices GROUP BY ALL),
r AS (
  SELECT m.col, m.variant, coalesce(c.choice, m.spelling) AS common
  FROM most m LEFT JOIN chosen c ON m.col = c.kind AND m.variant = c.variant
)
SELECT e.entry_id, a.common AS name, b.common AS manager, c.common AS ai_tool, d.common AS purpose,
       e.duration, e.result_outcome, e.notes, e.ts
FROM entries e
LEFT JOIN r a ON a.col = 'name' AND a.variant = lower(trim(e.name, {WS}))
LEFT JOIN r b ON b.col = 'manager' AND b.variant = lower(trim(e.manager, {WS}))
LEFT JOIN r c ON c.col = 'tool' AND c.variant = lower(trim(e.ai_tool, {WS}))
LEFT JOIN r d ON d.col = 'purpose' AND d.variant = lower(trim(e.purpose, {WS}))
