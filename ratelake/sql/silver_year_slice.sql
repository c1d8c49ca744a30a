-- Silver rows of two years.
SELECT series_id, data, valor, ano, mes, ano_mes, dia_semana FROM silver WHERE ano BETWEEN 2022 AND 2023
