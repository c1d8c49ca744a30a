-- Compounded rate over each series' whole Silver history.
SELECT series_id, (product(1 + valor / 100) - 1) * 100 AS taxa_acumulada, min(data) AS first_date,
       max(data) AS last_date, count(*) AS observations FROM silver GROUP BY series_id
