WITH choices AS (
SELECT * FROM (WITH s AS (
  SELECT CASE var_name WHEN 'MANAGER_CHOICES' THEN 'manager' WHEN 'TOOL_CHOICES' THEN 'tool'
                       WHEN 'PURPOSE_CHOICES' THEN 'purpose' END AS kind,
         list_filter(list_transform(string_split(var_value, ','), lambda x: trim(x, {WS})), lambda x: x <> '') AS l
  FROM app_settings WHERE var_name IN ('MANAGER_CHOICES', 'TOOL_CHOICES', 'PURPOSE_CHOICES')
)
SELECT kind, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS choice FROM s)
),
v AS (SELECT 'manager' AS kind, manager AS value FROM entries WHERE manager IS NOT NULL
      UNION ALL SELECT 'tool', ai_tool FROM entries WHERE ai_tool IS NOT NULL
      UNION ALL SELECT 'purpose', purpose FROM entries WHERE purpose IS NOT NULL)
SELECT kind, value, count(*) AS n_entries,
       EXISTS (SELECT 1 FROM choices c WHERE c.kind = v.kind
               AND lower(trim(c.choice, {WS})) = lower(trim(v.value, {WS}))) AS near_choice
FROM v
WHERE NOT EXISTS (SELECT 1 FROM choices c WHERE c.kind = v.kind AND c.choice = v.value)
GROUP BY kind, value
