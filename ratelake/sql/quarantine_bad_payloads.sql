-- Rejected responses with their raw body and reason.
SELECT request_id, series_id, fetched_at, http_status, outcome, body FROM audit WHERE outcome <> 'accepted'
