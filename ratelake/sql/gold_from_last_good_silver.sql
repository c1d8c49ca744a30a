-- Gold rows from each series' last good Silver load.
WITH silver AS (
    SELECT c.series_id, c.load_id, c.data, c.valor, c.ano, c.mes, c.ano_mes, c.dia_semana
    FROM lclean c JOIN lgood USING (series_id, load_id)
),
monthly0 AS (
    SELECT series_id, ano_mes, avg(valor) AS media_diaria_mensal,
           (product(1 + valor / 100) - 1) * 100 AS taxa_acumulada_mensal,
           count(valor) AS dias_uteis, min(data) AS data_inicio, max(data) AS data_fim
    FROM silver GROUP BY series_id, ano_mes
),
monthly AS (
    SELECT *,
           taxa_acumulada_mensal - lag(taxa_acumulada_mensal) OVER (PARTITION BY series_id ORDER BY ano_mes)
               AS variacao_mensal_pp,
           lag(ano_mes) OVER (PARTITION BY series_id ORDER BY ano_mes) AS prev_ano_mes
    FROM monthly0
),
annual AS (
    SELECT series_id, ano, avg(valor) AS media_diaria_anual,
           (product(1 + valor / 100) - 1) * 100 AS taxa_acumulada_anual, count(valor) AS dias_uteis
    FROM silver GROUP BY series_id, ano
),
gm AS (
    SELECT series_id, min(dias_uteis) AS o FROM monthly GROUP BY series_id
),
ga AS (
    SELECT series_id, count(*) FILTER (WHERE taxa_acumulada_anual < 0 OR taxa_acumulada_anual > 25) AS o
    FROM annual GROUP BY series_id
),
grep0 AS (
    SELECT series_id, 'month_completeness' AS gate, 1 AS gate_order, CAST(o AS DOUBLE) AS observed, o >= 10 AS passed
    FROM gm
    UNION ALL
    SELECT series_id, 'annual_range', 2, CAST(o AS DOUBLE), o = 0 FROM ga
),
grep AS (
    SELECT *, coalesce(gate_order = min(CASE WHEN NOT passed THEN gate_order END)
                                     OVER (PARTITION BY series_id), false) AS first_failure
    FROM grep0
),
published AS (
    SELECT series_id FROM grep GROUP BY series_id HAVING bool_and(passed)
),
gold AS (
    SELECT m.series_id, 'month' AS grain, m.ano_mes AS period, m.media_diaria_mensal AS media_diaria,
           m.taxa_acumulada_mensal AS taxa_acumulada, m.dias_uteis, m.data_inicio, m.data_fim,
           m.variacao_mensal_pp, m.variacao_mensal_pp IS NULL AS is_base_month
    FROM monthly m JOIN published USING (series_id)
    UNION ALL
    SELECT a.series_id, 'year', CAST(a.ano AS VARCHAR), a.media_diaria_anual, a.taxa_acumulada_anual, a.dias_uteis,
           NULL::DATE, NULL::DATE, NULL::DOUBLE, NULL::BOOLEAN
    FROM annual a JOIN published USING (series_id)
)
SELECT * FROM gold
