-- Per month, the spread of compounded monthly rates across series.
SELECT ano_mes, count(*) AS series, min(taxa_acumulada_mensal) AS min_taxa, max(taxa_acumulada_mensal) AS max_taxa,
       avg(taxa_acumulada_mensal) AS mean_taxa,
       arg_min(series_id, (taxa_acumulada_mensal, series_id)) AS lowest_series_id,
       arg_min(series_id, (-taxa_acumulada_mensal, series_id)) AS highest_series_id
FROM monthly GROUP BY ano_mes
