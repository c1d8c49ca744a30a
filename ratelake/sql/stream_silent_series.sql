-- Gaps of more than 12 days between the loads of a series, or after its last one.
WITH loads AS (
    SELECT series_id, loaded_at, max(load_id) AS load_id FROM bronze_observations GROUP BY ALL
),
gaps AS (
    SELECT *, lead(loaded_at) OVER (PARTITION BY series_id ORDER BY loaded_at) AS resumed_at, max(loaded_at) OVER () AS newest
    FROM loads
)
SELECT series_id, loaded_at AS silent_from, load_id AS last_load_id, resumed_at
FROM gaps WHERE coalesce(resumed_at, newest) > loaded_at + INTERVAL 288 HOUR
