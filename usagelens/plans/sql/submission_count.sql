SELECT name, count(*) AS n_entries FROM entries WHERE name IS NOT NULL GROUP BY name
