-- Typed complete records of every load once the whole log is read.
SELECT series_id, load_id, record_no, d AS data, v AS valor,
       CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, strftime(d, '%Y-%m') AS ano_mes,
       (['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'])[isodow(d)] AS dia_semana
FROM typed WHERE status = 'valid' AND v IS NOT NULL
