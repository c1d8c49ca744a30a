-- Quarantined records of each current load with the reason.
SELECT series_id, load_id, record_no, data_text AS data, valor_text AS valor,
       CASE WHEN status = 'malformed' THEN 'malformed_date'
            WHEN status = 'missing' THEN 'missing_date'
            ELSE 'bad_value' END AS reason
FROM ct WHERE status <> 'valid' OR v IS NULL
