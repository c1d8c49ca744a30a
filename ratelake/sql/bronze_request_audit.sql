-- First failing ingest check of every landed response.
SELECT request_id, series_id, http_status, records, lower_bound, upper_bound, outcome FROM audit
