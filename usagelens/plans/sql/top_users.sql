SELECT CAST(row_number() OVER (ORDER BY n_entries DESC, name) AS INTEGER) AS rank, name, n_entries
FROM (SELECT name, count(*) AS n_entries FROM entries WHERE name IS NOT NULL GROUP BY name)
QUALIFY rank <= 10
