-- Records of each series' current load.
SELECT series_id, load_id, record_no, data_text AS data, valor_text AS valor FROM ct
