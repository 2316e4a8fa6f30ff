SELECT entry_id, ts_text, ts FROM entries
