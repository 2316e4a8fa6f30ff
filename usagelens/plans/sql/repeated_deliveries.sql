SELECT entry_id, count(*) AS n_copies FROM usage_log GROUP BY entry_id HAVING count(*) > 1
