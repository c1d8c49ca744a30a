-- Monthly rates compounded per year beside the annual rate.
SELECT a.series_id, a.ano, m.months, m.taxa_from_months, a.taxa_acumulada_anual
FROM annual a
JOIN (SELECT series_id, CAST(left(ano_mes, 4) AS INTEGER) AS ano, count(*) AS months,
             (product(1 + taxa_acumulada_mensal / 100) - 1) * 100 AS taxa_from_months
      FROM monthly GROUP BY series_id, left(ano_mes, 4)) m USING (series_id, ano)
