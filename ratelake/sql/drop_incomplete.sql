-- Complete typed records of each current load.
SELECT series_id, load_id, record_no, data, valor FROM clean
