-- Gold gate annual_range per series of Silver.
SELECT series_id, gate, observed, passed FROM grep WHERE gate = 'annual_range'
