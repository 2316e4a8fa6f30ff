SELECT entry_id,
       coalesce(strftime(ts, '%m/%d/%Y'),
                CASE WHEN strpos(ts_text, 'T') > 0 THEN substr(ts_text, 1, strpos(ts_text, 'T') - 1)
                     ELSE ts_text END) AS display_date
FROM entries
