-- Record count of each payload against its window's bounds.
SELECT pp.request_id, 'row_count' AS gate, CAST(pp.n AS DOUBLE) AS observed, b.lower_bound, b.upper_bound,
       pp.n BETWEEN b.lower_bound AND b.upper_bound AS passed
FROM pp LEFT JOIN bounds b USING (request_id) WHERE pp.ok AND pp.objects AND pp.n > 0
