-- Whether each successful valid-JSON payload holds a record.
SELECT request_id, 'non_empty' AS gate, CAST(obs AS DOUBLE) AS observed, obs > 0 AS passed FROM (
    SELECT request_id,
           CASE WHEN kind = 'ARRAY' THEN n
                WHEN kind = 'OBJECT' THEN CASE WHEN json_keys(j) = [] THEN 0 ELSE 1 END
                WHEN kind = 'NULL' THEN 0 END AS obs
    FROM pp WHERE ok AND j IS NOT NULL)
