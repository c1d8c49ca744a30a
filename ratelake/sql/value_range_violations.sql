-- Complete records outside the daily range.
SELECT series_id, record_no, data, valor FROM clean WHERE valor < 0 OR valor > 0.2
