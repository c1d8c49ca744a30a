-- Silver rows of the series that pass every gate.
SELECT series_id, data, valor, ano, mes, ano_mes, dia_semana FROM silver
