WITH s AS (
  SELECT CASE var_name WHEN 'MANAGER_CHOICES' THEN 'manager' WHEN 'TOOL_CHOICES' THEN 'tool'
                       WHEN 'PURPOSE_CHOICES' THEN 'purpose' END AS kind,
         list_filter(list_transform(string_split(var_value, ','), lambda x: trim(x, {WS})), lambda x: x <> '') AS l
  FROM app_settings WHERE var_name IN ('MANAGER_CHOICES', 'TOOL_CHOICES', 'PURPOSE_CHOICES')
)
SELECT kind, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS choice FROM s
