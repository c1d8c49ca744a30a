-- Silver gate null_ratio per series, with its counts.
SELECT series_id, 'null_ratio' AS gate, cells, n AS rows, CAST(cells AS DOUBLE) / NULLIF(n, 0) AS observed,
       coalesce(CAST(cells AS DOUBLE) / NULLIF(n, 0) <= 0.01, true) AS passed FROM g_nr
