-- Each series' latest load that passes every Silver gate.
WITH silver AS (
    SELECT c.series_id, c.load_id, c.data, c.valor, c.ano, c.mes, c.ano_mes, c.dia_semana
    FROM lclean c JOIN lgood USING (series_id, load_id)
)
SELECT series_id, load_id, data, valor, ano, mes, ano_mes, dia_semana FROM silver
