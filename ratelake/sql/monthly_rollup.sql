-- Monthly mean and compounded rate with the change from the previous month.
SELECT series_id, ano_mes, media_diaria_mensal, taxa_acumulada_mensal, dias_uteis, data_inicio, data_fim,
       variacao_mensal_pp, variacao_mensal_pp IS NULL AS is_base_month FROM monthly
