-- Dates held by more than one complete record.
SELECT series_id, data, count(*) AS copies, count(DISTINCT valor) AS distinct_values, count(*) - 1 AS surplus
FROM clean GROUP BY series_id, data HAVING count(*) > 1
