-- Monthly compounded rates labelled with catalogue metadata.
SELECT m.series_id, m.ano_mes, c.series_code, nfc_normalize(trim(c.title, E' \t\n\r')) AS title,
       trim(c.unit, E' \t\n\r') AS unit, m.taxa_acumulada_mensal, m.dias_uteis
FROM monthly m LEFT JOIN rate_series c USING (series_id)
