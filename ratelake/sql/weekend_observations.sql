-- Complete records dated on a weekend.
SELECT series_id, record_no, data, valor, dia_semana FROM clean WHERE isodow(data) >= 6
