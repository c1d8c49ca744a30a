-- Monday-to-Friday days in each requested window.
SELECT request_id, window_start, window_end, weekdays FROM wd
