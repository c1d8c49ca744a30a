-- Running compounded rate within each calendar year.
SELECT series_id, data, ytd_observations, ytd_taxa FROM (
    SELECT series_id, data,
           count(*) OVER w AS ytd_observations,
           (product(1 + valor / 100) OVER w - 1) * 100 AS ytd_taxa
    FROM silver
    WINDOW w AS (PARTITION BY series_id, ano ORDER BY data RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
