WITH t AS (
  SELECT
    count_if(name IS NULL) AS name_null, count_if(name IS NOT NULL AND trim(name, {WS}) = '') AS name_blank,
    count_if(trim(name, {WS}) <> '' AND trim(name, {WS}) <> name) AS name_padded,
    count_if(manager IS NULL) AS manager_null, count_if(manager IS NOT NULL AND trim(manager, {WS}) = '') AS manager_blank,
    count_if(trim(manager, {WS}) <> '' AND trim(manager, {WS}) <> manager) AS manager_padded,
    count_if(ai_tool IS NULL) AS ai_tool_null, count_if(ai_tool IS NOT NULL AND trim(ai_tool, {WS}) = '') AS ai_tool_blank,
    count_if(trim(ai_tool, {WS}) <> '' AND trim(ai_tool, {WS}) <> ai_tool) AS ai_tool_padded,
    count_if(purpose IS NULL) AS purpose_null, count_if(purpose IS NOT NULL AND trim(purpose, {WS}) = '') AS purpose_blank,
    count_if(trim(purpose, {WS}) <> '' AND trim(purpose, {WS}) <> purpose) AS purpose_padded,
    count_if(result_outcome IS NULL) AS result_outcome_null,
    count_if(result_outcome IS NOT NULL AND trim(result_outcome, {WS}) = '') AS result_outcome_blank,
    count_if(trim(result_outcome, {WS}) <> '' AND trim(result_outcome, {WS}) <> result_outcome) AS result_outcome_padded,
    count_if(duration IS NULL) AS duration_null, count_if(duration <= 0) AS duration_not_positive,
    count_if(ts_text IS NULL) AS ts_null, count_if(ts_text IS NOT NULL AND ts IS NULL) AS ts_unparseable,
    (SELECT count(*) FROM usage_log) - count(*) AS entry_id_repeated_delivery
  FROM entries
)
SELECT split_part(k, '|', 1) AS column_name, split_part(k, '|', 2) AS issue, CAST(v AS BIGINT) AS n_entries
FROM (UNPIVOT (SELECT
        name_null AS "name|null", name_blank AS "name|blank", name_padded AS "name|padded",
        manager_null AS "manager|null", manager_blank AS "manager|blank", manager_padded AS "manager|padded",
        ai_tool_null AS "ai_tool|null", ai_tool_blank AS "ai_tool|blank", ai_tool_padded AS "ai_tool|padded",
        purpose_null AS "purpose|null", purpose_blank AS "purpose|blank", purpose_padded AS "purpose|padded",
        result_outcome_null AS "result_outcome|null", result_outcome_blank AS "result_outcome|blank",
        result_outcome_padded AS "result_outcome|padded",
        duration_null AS "duration|null", duration_not_positive AS "duration|not_positive",
        ts_null AS "ts|null", ts_unparseable AS "ts|unparseable",
        entry_id_repeated_delivery AS "entry_id|repeated_delivery" FROM t)
      ON COLUMNS(*) INTO NAME k VALUE v)
