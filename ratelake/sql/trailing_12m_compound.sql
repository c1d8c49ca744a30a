-- Twelve calendar months of monthly rates compounded.
SELECT m.series_id, m.ano_mes, CAST(count(*) AS INTEGER) AS months_present,
       (product(1 + p.taxa_acumulada_mensal / 100) - 1) * 100 AS taxa_12m, count(*) = 12 AS complete
FROM monthly m JOIN monthly p
  ON p.series_id = m.series_id
 AND CAST(p.ano_mes || '-01' AS DATE) BETWEEN CAST(m.ano_mes || '-01' AS DATE) - INTERVAL 11 MONTH
                                          AND CAST(m.ano_mes || '-01' AS DATE)
GROUP BY m.series_id, m.ano_mes
