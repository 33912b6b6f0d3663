-- Key/value records with key below five.
SELECT rec_key, rec_value FROM kv_records WHERE rec_key < 5
