-- Required keys absent from every record of a payload.
SELECT request_id, 'payload_columns' AS gate, missing, CAST(len(missing) AS DOUBLE) AS observed,
       len(missing) = 0 AS passed
FROM pp WHERE ok AND objects AND n > 0
