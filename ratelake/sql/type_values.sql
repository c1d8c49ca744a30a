-- Lenient typing of every distinct Bronze record's rate text.
SELECT load_id, record_no, valor_text, v AS valor FROM typed
