-- Profile of each series' current load.
SELECT c.series_id, g.max_gap_days, m.min_month_rows, c.first_date, c.last_date, c.complete_rows, c.distinct_dates
FROM (SELECT series_id, min(data) AS first_date, max(data) AS last_date, count(*) AS complete_rows,
             count(DISTINCT data) AS distinct_dates FROM clean GROUP BY series_id) c
JOIN (SELECT series_id, max(gap_days) AS max_gap_days FROM gaps GROUP BY series_id) g USING (series_id)
JOIN (SELECT series_id, min(k) AS min_month_rows
      FROM (SELECT series_id, ano_mes, count(*) AS k FROM clean GROUP BY series_id, ano_mes) GROUP BY series_id) m
  USING (series_id)
