-- Years whose compounded annual rate breaks the Gold range.
SELECT series_id, ano, taxa_acumulada_anual FROM annual WHERE taxa_acumulada_anual < 0 OR taxa_acumulada_anual > 25
