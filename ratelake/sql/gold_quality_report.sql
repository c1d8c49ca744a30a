-- Both Gold gates per series with the first failure.
SELECT series_id, gate, gate_order, observed, passed, first_failure FROM grep
