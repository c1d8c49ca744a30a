-- Silver gate allowed_years per series of the current loads.
SELECT series_id, gate, observed, passed FROM rep WHERE gate = 'allowed_years'
