-- Days since the previous distinct observed date.
SELECT series_id, data, gap_days FROM gaps
