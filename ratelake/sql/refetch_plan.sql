-- Every missing business day of a series, grouped by the observed business day before it.
WITH business AS (
    SELECT DISTINCT data FROM latest WHERE isodow(data) <= 5
),
spans AS (
    SELECT series_id, min(data) AS first_date, max(data) AS last_date FROM latest GROUP BY series_id
),
holes AS (
    SELECT s.series_id, b.data FROM spans s JOIN business b ON b.data BETWEEN s.first_date AND s.last_date
    ANTI JOIN latest l ON l.series_id = s.series_id AND l.data = b.data
),
own AS (
    SELECT series_id, data FROM latest WHERE isodow(data) <= 5
),
placed AS (
    SELECT h.series_id, h.data, o.data AS held_before
    FROM holes h ASOF LEFT JOIN own o ON h.series_id = o.series_id AND h.data >= o.data
)
SELECT series_id, strftime(min(data), '%d/%m/%Y') AS date_from, strftime(max(data), '%d/%m/%Y') AS date_to, count(*) AS missing_days
FROM placed GROUP BY series_id, held_before
