-- Quarterly mean and compounded rate.
SELECT series_id, CAST(ano AS VARCHAR) || '-Q' || CAST(quarter(data) AS VARCHAR) AS trimestre,
       avg(valor) AS media_diaria, (product(1 + valor / 100) - 1) * 100 AS taxa_acumulada,
       count(valor) AS dias_uteis, min(data) AS data_inicio, max(data) AS data_fim
FROM silver GROUP BY series_id, trimestre
