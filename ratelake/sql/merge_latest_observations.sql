-- One observation per series and date; the latest load wins.
SELECT series_id, data, valor, load_id, loaded_at FROM latest
