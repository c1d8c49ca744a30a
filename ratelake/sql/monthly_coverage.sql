-- Weekdays expected and observed per series and calendar month of its span.
SELECT s.series_id, strftime(m.month_start, '%Y-%m') AS ano_mes,
       CAST((SELECT count(*) FROM range(greatest(m.month_start, s.first_date),
                                        least(m.month_start + INTERVAL 1 MONTH, s.last_date + INTERVAL 1 DAY),
                                        INTERVAL 1 DAY) r(d) WHERE isodow(r.d) <= 5) AS INTEGER) AS expected_weekdays,
       CAST(coalesce(o.wk, 0) AS INTEGER) AS observed_weekdays,
       CAST((SELECT count(*) FROM range(greatest(m.month_start, s.first_date),
                                        least(m.month_start + INTERVAL 1 MONTH, s.last_date + INTERVAL 1 DAY),
                                        INTERVAL 1 DAY) r(d) WHERE isodow(r.d) <= 5) - coalesce(o.wk, 0) AS INTEGER)
           AS missing_weekdays,
       CAST(coalesce(o.we, 0) AS INTEGER) AS weekend_rows
FROM (SELECT series_id, min(data) AS first_date, max(data) AS last_date FROM silver GROUP BY series_id) s
CROSS JOIN LATERAL (SELECT CAST(r.m AS DATE) AS month_start
                    FROM range(date_trunc('month', s.first_date), s.last_date + INTERVAL 1 DAY, INTERVAL 1 MONTH) r(m)) m
LEFT JOIN (SELECT series_id, ano_mes, count(DISTINCT data) FILTER (WHERE isodow(data) <= 5) AS wk,
                  count(*) FILTER (WHERE isodow(data) >= 6) AS we
           FROM silver GROUP BY series_id, ano_mes) o
  ON o.series_id = s.series_id AND o.ano_mes = strftime(m.month_start, '%Y-%m')
