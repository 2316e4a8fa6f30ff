SELECT DISTINCT manager FROM entries WHERE manager IS NOT NULL ORDER BY manager
