-- Weekdays inside each series' span with no observation.
SELECT s.series_id, CAST(r.d AS DATE) AS data,
       (['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'])[isodow(r.d)] AS dia_semana
FROM (SELECT series_id, min(data) AS first_date, max(data) AS last_date FROM silver GROUP BY series_id) s
CROSS JOIN LATERAL range(s.first_date, s.last_date + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
WHERE isodow(r.d) <= 5
  AND NOT EXISTS (SELECT 1 FROM silver x WHERE x.series_id = s.series_id AND x.data = CAST(r.d AS DATE))
