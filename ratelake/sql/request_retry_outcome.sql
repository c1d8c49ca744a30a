-- Retry chains of request attempts and how each ended.
SELECT c.request_id AS first_request_id, c.series_id, c.date_from, c.date_to,
       CAST(count(*) AS INTEGER) AS attempts,
       arg_max(m.request_id, (m.attempt, m.requested_at)) AS final_request_id,
       (SELECT any_value(http_status) FROM fetch_responses f
         WHERE f.request_id = arg_max(m.request_id, (m.attempt, m.requested_at))) AS final_status,
       arg_max(m.request_id, (m.attempt, m.requested_at)) IN (SELECT load_id FROM bronze_observations) AS loaded
FROM fetch_requests c
JOIN (SELECT r.*,
             (SELECT arg_max(s.request_id, (s.requested_at, s.request_id)) FROM fetch_requests s
               WHERE s.attempt = 1 AND s.series_id = r.series_id AND s.date_from = r.date_from
                 AND s.date_to = r.date_to AND (s.requested_at < r.requested_at OR s.request_id = r.request_id))
                 AS chain_id
      FROM fetch_requests r) m ON m.chain_id = c.request_id
WHERE c.attempt = 1
GROUP BY c.request_id, c.series_id, c.date_from, c.date_to
