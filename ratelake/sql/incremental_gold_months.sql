-- Months that the newest good load of each series changes, with the month after each.
WITH good AS (
    SELECT r.*, g.load_id IS NOT NULL AS newest
    FROM per_load r JOIN lpass p USING (series_id, load_id) LEFT JOIN lgood g USING (series_id, load_id)
),
merged AS (
    SELECT *, strftime(data, '%Y-%m') AS ano_mes FROM good
    QUALIFY row_number() OVER (PARTITION BY series_id, data ORDER BY loaded_at DESC, load_id DESC) = 1
),
before AS (
    SELECT series_id, data, valor FROM good WHERE NOT newest
    QUALIFY row_number() OVER (PARTITION BY series_id, data ORDER BY loaded_at DESC, load_id DESC) = 1
),
changes AS (
    SELECT m.series_id, m.ano_mes, count(*) AS changed_dates
    FROM merged m LEFT JOIN before b USING (series_id, data) WHERE m.valor IS DISTINCT FROM b.valor GROUP BY ALL
),
rates AS (
    SELECT series_id, ano_mes, avg(valor) AS media_diaria_mensal,
           (product(1 + valor / 100) - 1) * 100 AS taxa_acumulada_mensal,
           count(*) AS dias_uteis, min(data) AS data_inicio, max(data) AS data_fim
    FROM merged GROUP BY series_id, ano_mes
),
months AS (
    SELECT r.*, changed_dates, lag(changed_dates) OVER w AS changed_before,
           taxa_acumulada_mensal - lag(taxa_acumulada_mensal) OVER w AS variacao_mensal_pp
    FROM rates r LEFT JOIN changes USING (series_id, ano_mes)
    WINDOW w AS (PARTITION BY series_id ORDER BY ano_mes)
),
years AS (
    SELECT series_id, year(data) AS y, (product(1 + valor / 100) - 1) * 100 AS taxa FROM merged GROUP BY ALL
),
passing AS (
    SELECT series_id FROM months GROUP BY series_id HAVING min(dias_uteis) >= 10
    EXCEPT SELECT series_id FROM years WHERE taxa < 0 OR taxa > 25
)
SELECT series_id, ano_mes, media_diaria_mensal, taxa_acumulada_mensal, dias_uteis, data_inicio, data_fim,
       variacao_mensal_pp, variacao_mensal_pp IS NULL AS is_base_month, coalesce(changed_dates, 0) AS changed_dates,
       series_id IN (SELECT series_id FROM passing) AS published
FROM months WHERE changed_dates IS NOT NULL OR changed_before IS NOT NULL
