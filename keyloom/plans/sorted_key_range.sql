-- Records with 1000 <= rec_key <= 1999.
SELECT rec_key, rec_value FROM kv_records WHERE rec_key BETWEEN 1000 AND 1999
