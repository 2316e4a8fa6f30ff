SELECT lower(trim(name, {WS})) AS norm_name, count(DISTINCT name) AS n_spellings, count(*) AS n_entries
FROM entries WHERE trim(name, {WS}) <> ''
GROUP BY 1 HAVING count(DISTINCT name) >= 2
