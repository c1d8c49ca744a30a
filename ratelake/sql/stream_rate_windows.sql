-- Each request without a load in the log, with the outcome of its response.
SELECT r.request_id, r.series_id, a.http_status, coalesce(a.outcome, 'no_answer') AS outcome,
       CAST(CASE WHEN a.outcome = 'accepted' THEN a.records ELSE 0 END AS BIGINT) AS stored_records
FROM fetch_requests r LEFT JOIN audit a USING (request_id)
WHERE r.request_id NOT IN (SELECT load_id FROM bronze_observations)
