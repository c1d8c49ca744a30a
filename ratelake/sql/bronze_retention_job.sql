-- What each load of the log is still needed for.
WITH sizes AS (
    SELECT load_id, series_id, count(*) AS rows, count(DISTINCT record_no) AS records FROM bronze_observations GROUP BY ALL
),
wins AS (
    SELECT load_id, count(*) AS winning_values FROM latest GROUP BY load_id
),
good_wins AS (
    SELECT load_id, count(*) AS good_values FROM (
        SELECT r.* FROM per_load r JOIN lpass USING (series_id, load_id)
        QUALIFY row_number() OVER (PARTITION BY r.series_id, data ORDER BY r.loaded_at DESC, load_id DESC) = 1
    ) GROUP BY load_id
)
SELECT *, current OR last_good OR winning_values > 0 OR good_values > 0 AS kept
FROM (
    SELECT load_id, series_id, rows, records, load_id IN (SELECT load_id FROM cur) AS current,
           load_id IN (SELECT load_id FROM lgood) AS last_good,
           coalesce(winning_values, 0) AS winning_values, coalesce(good_values, 0) AS good_values
    FROM sizes LEFT JOIN wins USING (load_id) LEFT JOIN good_wins USING (load_id)
)
