SELECT count(*) AS total_entries, avg(duration) AS avg_duration FROM entries
