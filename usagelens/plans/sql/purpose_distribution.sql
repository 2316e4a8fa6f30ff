SELECT purpose, count(*) AS n_entries FROM entries WHERE purpose IS NOT NULL
GROUP BY purpose ORDER BY n_entries DESC, purpose
