-- Each series' load history.
SELECT b.series_id, count(DISTINCT b.load_id) AS loads, count(*) AS raw_rows,
       count(DISTINCT (b.load_id, b.record_no)) AS records, min(b.loaded_at) AS first_loaded_at,
       max(b.loaded_at) AS last_loaded_at,
       arg_max(b.load_id, (b.loaded_at, b.load_id)) AS current_load_id
FROM bronze_observations b GROUP BY b.series_id
