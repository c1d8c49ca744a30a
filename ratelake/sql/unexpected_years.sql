-- Observed years outside the allowed years.
SELECT series_id, ano, count(*) AS records FROM clean WHERE ano NOT BETWEEN 2020 AND 2024 GROUP BY series_id, ano
