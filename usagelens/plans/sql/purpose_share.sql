SELECT purpose, count(*) AS n_entries,
       count(*) * 100.0 / (SELECT count(*) FROM entries WHERE purpose IS NOT NULL) AS pct
FROM entries WHERE purpose IS NOT NULL GROUP BY purpose
