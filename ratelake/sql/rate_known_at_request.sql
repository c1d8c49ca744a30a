-- The version of each monthly rate in force when a request was sent, beside the latest one.
WITH months AS (
    SELECT DISTINCT request_id, series_id, requested_at, strftime(r.m, '%Y-%m') AS ano_mes
    FROM (SELECT win.*, requested_at FROM win JOIN fetch_requests USING (request_id)) w,
         range(date_trunc('month', window_start), window_end + INTERVAL 1 DAY, INTERVAL 1 MONTH) r(m)
    WHERE window_start <= window_end
)
SELECT m.request_id, m.series_id, m.ano_mes, k.load_id AS known_load_id, k.taxa_acumulada_mensal AS known_taxa,
       l.taxa_acumulada_mensal AS latest_taxa, l.taxa_acumulada_mensal - k.taxa_acumulada_mensal AS revisao_pp
FROM months m
JOIN vintages l ON l.series_id = m.series_id AND l.ano_mes = m.ano_mes AND l.valid_to IS NULL
LEFT JOIN vintages k ON k.series_id = m.series_id AND k.ano_mes = m.ano_mes AND k.valid_from <= m.requested_at
                    AND (k.valid_to IS NULL OR k.valid_to > m.requested_at)
