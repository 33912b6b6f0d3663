-- Every key/value record, repeats and NULL values included.
SELECT rec_key, rec_value FROM kv_records
