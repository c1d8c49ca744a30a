-- Latest value per series and date once the whole log is read.
SELECT series_id, data, valor, load_id, loaded_at FROM latest
