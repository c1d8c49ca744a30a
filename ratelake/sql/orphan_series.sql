-- Requested or loaded series missing from the catalogue.
SELECT s.series_id,
       (SELECT count(*) FROM fetch_requests r WHERE r.series_id = s.series_id) AS requests,
       (SELECT count(DISTINCT load_id) FROM bronze_observations b WHERE b.series_id = s.series_id) AS loads,
       (SELECT count(*) FROM bronze_observations b WHERE b.series_id = s.series_id) AS bronze_rows
FROM (SELECT series_id FROM fetch_requests UNION SELECT series_id FROM bronze_observations) s
WHERE s.series_id NOT IN (SELECT series_id FROM rate_series)
