WITH t AS (
  SELECT lower(trim(ai_tool, {WS})) AS tool, list_distinct(list_concat(
           regexp_extract_all(lower(coalesce(result_outcome, '')), '\p{L}{2,}'),
           regexp_extract_all(lower(coalesce(notes, '')), '\p{L}{2,}'))) AS words
  FROM entries WHERE coalesce(trim(ai_tool, {WS}), '') <> ''
),
c AS (SELECT tool, word, count(*) AS n_entries FROM (SELECT tool, unnest(words) AS word FROM t) GROUP BY tool, word),
n AS (SELECT tool, count(*) AS n FROM t GROUP BY tool),
s AS (
  SELECT c.tool, c.word, c.n_entries,
         round(c.n_entries * ln((c.n_entries / n.n) / (sum(c.n_entries) OVER (PARTITION BY c.word) / (SELECT count(*) FROM t))), 6) AS score
  FROM c JOIN n ON c.tool = n.tool
)
SELECT tool, CAST(row_number() OVER (PARTITION BY tool ORDER BY score DESC, word) AS INTEGER) AS rank, word, n_entries, score
FROM s WHERE score > 0 QUALIFY rank <= 10
