-- Values a later load changed for a date an earlier load delivered.
SELECT series_id, data, load_id, valor, previous_load_id, previous_valor, valor - previous_valor AS delta FROM (
    SELECT series_id, data, load_id, valor,
           lag(load_id) OVER w AS previous_load_id, lag(valor) OVER w AS previous_valor
    FROM per_load
    WINDOW w AS (PARTITION BY series_id, data ORDER BY loaded_at, load_id))
WHERE previous_load_id IS NOT NULL AND valor IS DISTINCT FROM previous_valor
