-- Accepted record-count range of each request window.
SELECT request_id, weekdays, lower_bound, upper_bound FROM bounds
