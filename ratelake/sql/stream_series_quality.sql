-- Once the whole log is read, the streamed report is that of the current loads.
SELECT series_id, gate, gate_order, observed, passed, first_failure FROM rep
