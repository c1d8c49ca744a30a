-- Loads whose rows were appended more than once.
SELECT load_id, any_value(series_id) AS series_id, count(*) AS rows, count(DISTINCT record_no) AS records,
       count(*) - count(DISTINCT record_no) AS surplus_rows
FROM bronze_observations GROUP BY load_id HAVING count(*) > count(DISTINCT record_no)
