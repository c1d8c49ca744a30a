-- Rates far from the median of the 21 observations around them.
SELECT series_id, data, valor, mediana, desvio
FROM (SELECT *, list_aggregate(list_transform(near, lambda v: abs(v - mediana)), 'median') AS desvio
      FROM (SELECT series_id, data, valor, median(valor) OVER around AS mediana, list(valor) OVER around AS near
            FROM silver
            WINDOW around AS (PARTITION BY series_id ORDER BY data ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING))
      WHERE len(near) = 21)
WHERE 0.6745 * abs(valor - mediana) > 3.5 * desvio
