-- Annual mean and compounded rate from the daily rows.
SELECT series_id, ano, media_diaria_anual, taxa_acumulada_anual, dias_uteis FROM annual
