-- Strict day-first typing of every distinct Bronze record's date.
SELECT load_id, record_no, data_text, d AS data, status FROM typed
