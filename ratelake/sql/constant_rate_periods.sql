-- Longest runs of a series' observed dates with equal rates, numbered by the changes so far.
WITH steps AS (
    SELECT *, valor IS DISTINCT FROM lag(valor) OVER (PARTITION BY series_id ORDER BY data) AS changed FROM silver
),
runs AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY series_id ORDER BY data) AS run FROM steps
),
periods AS (
    SELECT series_id, run, min(data) AS data_inicio, max(data) AS data_fim, min(valor) AS valor, count(*) AS dias_uteis,
        (product(1 + valor / 100) - 1) * 100 AS taxa_acumulada
    FROM runs GROUP BY series_id, run
)
SELECT series_id, data_inicio, data_fim, valor, dias_uteis, taxa_acumulada,
    valor - lag(valor) OVER (PARTITION BY series_id ORDER BY run) AS variacao_pp
FROM periods
