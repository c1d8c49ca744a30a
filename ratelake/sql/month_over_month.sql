-- Change of each month's compounded rate against the previous month present.
SELECT series_id, ano_mes, prev_ano_mes, variacao_mensal_pp, variacao_mensal_pp IS NULL AS is_base_month FROM monthly
