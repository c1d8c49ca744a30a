-- Monthly rates of the latest values once the whole log is read.
SELECT series_id, strftime(data, '%Y-%m') AS ano_mes, avg(valor) AS media_diaria_mensal,
       (product(1 + valor / 100) - 1) * 100 AS taxa_acumulada_mensal, count(*) AS dias_uteis,
       min(data) AS data_inicio, max(data) AS data_fim
FROM latest GROUP BY series_id, strftime(data, '%Y-%m')
