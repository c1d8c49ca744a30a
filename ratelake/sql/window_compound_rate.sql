-- Compounded Silver rate over each requested window.
SELECT w.request_id, w.series_id, count(s.valor) AS observations,
       coalesce((product(1 + s.valor / 100) - 1) * 100, 0) AS taxa_acumulada,
       min(s.data) AS first_date, max(s.data) AS last_date
FROM win w LEFT JOIN silver s
  ON s.series_id = w.series_id AND s.data BETWEEN w.window_start AND w.window_end
GROUP BY w.request_id, w.series_id
