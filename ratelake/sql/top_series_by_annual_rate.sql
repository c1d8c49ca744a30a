-- Five series with the highest compounded annual rate per year.
SELECT ano, rank, series_id, taxa_acumulada_anual, dias_uteis FROM (
    SELECT ano, CAST(row_number() OVER (PARTITION BY ano ORDER BY taxa_acumulada_anual DESC, series_id) AS INTEGER)
               AS rank,
           series_id, taxa_acumulada_anual, dias_uteis
    FROM annual) WHERE rank <= 5
