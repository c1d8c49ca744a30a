-- Complete records of each current load with calendar attributes.
SELECT series_id, load_id, record_no, data, valor, ano, mes, ano_mes, dia_semana FROM clean
