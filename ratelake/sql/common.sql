-- Tables that several queries build on: typed records, current loads, gates, rollups and checked responses.
WITH recs AS (
    SELECT DISTINCT series_id, load_id, record_no, data, valor, loaded_at FROM bronze_observations
),
typed AS (
    SELECT
        series_id, load_id, record_no, data AS data_text, valor AS valor_text, loaded_at,
        CASE
            WHEN data IS NULL OR data IN ('', 'NaT', 'nan') THEN 'missing'
            WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 AND try_strptime(data, '%d/%m/%Y') IS NOT NULL THEN 'valid'
            ELSE 'malformed'
        END AS status,
        CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS d,
        CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'),
                                    '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?)')
             THEN CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v
    FROM recs
),
cur AS (
    SELECT series_id, load_id
    FROM (SELECT DISTINCT series_id, load_id, loaded_at FROM recs)
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY loaded_at DESC, load_id DESC) = 1
),
ct AS (
    SELECT t.* FROM typed t JOIN cur USING (series_id, load_id)
),
clean AS (
    SELECT
        series_id, load_id, record_no, d AS data, v AS valor,
        CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, strftime(d, '%Y-%m') AS ano_mes,
        (['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'])[isodow(d)] AS dia_semana
    FROM ct
    WHERE status = 'valid' AND v IS NOT NULL
),
gaps AS (
    SELECT series_id, data,
           CAST(datediff('day', lag(data) OVER (PARTITION BY series_id ORDER BY data), data) AS INTEGER) AS gap_days
    FROM (SELECT DISTINCT series_id, data FROM clean)
),
series AS (
    SELECT DISTINCT series_id FROM cur
),
g_df AS (
    SELECT series_id, count(*) FILTER (WHERE status = 'malformed') AS o FROM ct GROUP BY series_id
),
g_nr AS (
    SELECT series_id,
           count(*) FILTER (WHERE status = 'missing') + count(*) FILTER (WHERE v IS NULL) AS cells,
           count(*) AS n
    FROM ct GROUP BY series_id
),
g_vr AS (
    SELECT s.series_id, count(c.valor) FILTER (WHERE c.valor < 0 OR c.valor > 0.2) AS o
    FROM series s LEFT JOIN clean c USING (series_id) GROUP BY s.series_id
),
g_ay AS (
    SELECT s.series_id, count(DISTINCT c.ano) FILTER (WHERE c.ano NOT BETWEEN 2020 AND 2024) AS o
    FROM series s LEFT JOIN clean c USING (series_id) GROUP BY s.series_id
),
g_ud AS (
    SELECT s.series_id, count(c.data) - count(DISTINCT c.data) AS o
    FROM series s LEFT JOIN clean c USING (series_id) GROUP BY s.series_id
),
g_mg AS (
    SELECT s.series_id, max(g.gap_days) AS o
    FROM series s LEFT JOIN gaps g USING (series_id) GROUP BY s.series_id
),
rep0 AS (
    SELECT series_id, 'date_format' AS gate, 1 AS gate_order, CAST(o AS DOUBLE) AS observed, o = 0 AS passed FROM g_df
    UNION ALL
    SELECT series_id, 'null_ratio', 2, CAST(cells AS DOUBLE) / NULLIF(n, 0),
           coalesce(CAST(cells AS DOUBLE) / NULLIF(n, 0) <= 0.01, true) FROM g_nr
    UNION ALL
    SELECT series_id, 'value_range', 3, CAST(o AS DOUBLE), o = 0 FROM g_vr
    UNION ALL
    SELECT series_id, 'allowed_years', 4, CAST(o AS DOUBLE), o = 0 FROM g_ay
    UNION ALL
    SELECT series_id, 'unique_dates', 5, CAST(o AS DOUBLE), o = 0 FROM g_ud
    UNION ALL
    SELECT series_id, 'max_gap', 6, CAST(o AS DOUBLE), coalesce(o <= 12, true) FROM g_mg
),
rep AS (
    SELECT *, coalesce(gate_order = min(CASE WHEN NOT passed THEN gate_order END)
                                     OVER (PARTITION BY series_id), false) AS first_failure
    FROM rep0
),
verdict AS (
    SELECT series_id, bool_and(passed) AS ok FROM rep GROUP BY series_id
),
silver AS (
    SELECT c.series_id, c.data, c.valor, c.ano, c.mes, c.ano_mes, c.dia_semana
    FROM clean c JOIN verdict v USING (series_id) WHERE v.ok
),
monthly0 AS (
    SELECT series_id, ano_mes, avg(valor) AS media_diaria_mensal,
           (product(1 + valor / 100) - 1) * 100 AS taxa_acumulada_mensal,
           count(valor) AS dias_uteis, min(data) AS data_inicio, max(data) AS data_fim
    FROM silver GROUP BY series_id, ano_mes
),
monthly AS (
    SELECT *,
           taxa_acumulada_mensal - lag(taxa_acumulada_mensal) OVER (PARTITION BY series_id ORDER BY ano_mes)
               AS variacao_mensal_pp,
           lag(ano_mes) OVER (PARTITION BY series_id ORDER BY ano_mes) AS prev_ano_mes
    FROM monthly0
),
annual AS (
    SELECT series_id, ano, avg(valor) AS media_diaria_anual,
           (product(1 + valor / 100) - 1) * 100 AS taxa_acumulada_anual, count(valor) AS dias_uteis
    FROM silver GROUP BY series_id, ano
),
resp AS (
    SELECT DISTINCT * FROM fetch_responses
),
p0 AS (
    SELECT request_id, fetched_at, http_status, body,
           http_status BETWEEN 200 AND 299 AS ok,
           try_cast(CASE WHEN coalesce(json_valid(body), false) THEN body END AS JSON) AS j
    FROM resp
),
p AS (
    SELECT *, json_type(j) AS kind,
           CASE WHEN json_type(j) = 'ARRAY' THEN CAST(json_array_length(j) AS INTEGER) END AS n,
           CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') END AS elems
    FROM p0
),
pp AS (
    SELECT *,
           kind = 'ARRAY' AND coalesce(list_bool_and(list_transform(elems, lambda e: json_type(e) = 'OBJECT')), true)
               AS objects,
           CASE WHEN kind = 'ARRAY' THEN list_filter(['data', 'valor'],
                lambda k: NOT list_contains(flatten(list_transform(elems, lambda e: json_keys(e))), k)) END AS missing
    FROM p
),
win AS (
    SELECT request_id, series_id, date_from, date_to,
           CAST(CASE WHEN regexp_full_match(date_from, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(date_from, '%d/%m/%Y') END AS DATE) AS window_start,
           CAST(CASE WHEN regexp_full_match(date_to, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(date_to, '%d/%m/%Y') END AS DATE) AS window_end
    FROM fetch_requests
),
wd AS (
    SELECT win.*,
           CAST(coalesce((SELECT count(*) FROM range(window_start, window_end + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
                          WHERE isodow(r.d) <= 5), 0) AS INTEGER) AS weekdays
    FROM win
),
bounds AS (
    SELECT *, CAST(floor(weekdays * 0.95 * (1 - 0.1)) AS INTEGER) AS lower_bound,
              CAST(floor(weekdays * 0.95 * (1 + 0.1)) AS INTEGER) AS upper_bound
    FROM wd
),
audit AS (
    SELECT pp.request_id, b.series_id, pp.http_status, pp.n AS records, b.lower_bound, b.upper_bound,
           pp.fetched_at, pp.body,
           CASE
               WHEN NOT pp.ok THEN 'http_error'
               WHEN pp.j IS NULL THEN 'invalid_json'
               WHEN pp.kind = 'NULL' OR (pp.kind = 'ARRAY' AND pp.n = 0)
                    OR (pp.kind = 'OBJECT' AND json_keys(pp.j) = []) THEN 'empty_payload'
               WHEN NOT pp.objects THEN 'invalid_json'
               WHEN len(pp.missing) > 0 THEN 'missing_columns'
               WHEN NOT (pp.n BETWEEN b.lower_bound AND b.upper_bound) THEN 'row_count'
               ELSE 'accepted'
           END AS outcome
    FROM pp LEFT JOIN bounds b USING (request_id)
),
gm AS (
    SELECT series_id, min(dias_uteis) AS o FROM monthly GROUP BY series_id
),
ga AS (
    SELECT series_id, count(*) FILTER (WHERE taxa_acumulada_anual < 0 OR taxa_acumulada_anual > 25) AS o
    FROM annual GROUP BY series_id
),
grep0 AS (
    SELECT series_id, 'month_completeness' AS gate, 1 AS gate_order, CAST(o AS DOUBLE) AS observed, o >= 10 AS passed
    FROM gm
    UNION ALL
    SELECT series_id, 'annual_range', 2, CAST(o AS DOUBLE), o = 0 FROM ga
),
grep AS (
    SELECT *, coalesce(gate_order = min(CASE WHEN NOT passed THEN gate_order END)
                                     OVER (PARTITION BY series_id), false) AS first_failure
    FROM grep0
),
published AS (
    SELECT series_id FROM grep GROUP BY series_id HAVING bool_and(passed)
),
gold AS (
    SELECT m.series_id, 'month' AS grain, m.ano_mes AS period, m.media_diaria_mensal AS media_diaria,
           m.taxa_acumulada_mensal AS taxa_acumulada, m.dias_uteis, m.data_inicio, m.data_fim,
           m.variacao_mensal_pp, m.variacao_mensal_pp IS NULL AS is_base_month
    FROM monthly m JOIN published USING (series_id)
    UNION ALL
    SELECT a.series_id, 'year', CAST(a.ano AS VARCHAR), a.media_diaria_anual, a.taxa_acumulada_anual, a.dias_uteis,
           NULL::DATE, NULL::DATE, NULL::DOUBLE, NULL::BOOLEAN
    FROM annual a JOIN published USING (series_id)
),
lclean AS (
    SELECT series_id, load_id, loaded_at, record_no, d AS data, v AS valor,
           CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, strftime(d, '%Y-%m') AS ano_mes,
           (['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'])[isodow(d)] AS dia_semana
    FROM typed WHERE status = 'valid' AND v IS NOT NULL
),
lgaps AS (
    SELECT series_id, load_id,
           max(datediff('day', prev, data)) AS max_gap
    FROM (SELECT series_id, load_id, data, lag(data) OVER (PARTITION BY series_id, load_id ORDER BY data) AS prev
          FROM (SELECT DISTINCT series_id, load_id, data FROM lclean))
    GROUP BY series_id, load_id
),
lall AS (
    SELECT series_id, load_id, any_value(loaded_at) AS loaded_at,
           count(*) FILTER (WHERE status = 'malformed') AS malformed,
           count(*) FILTER (WHERE status = 'missing') + count(*) FILTER (WHERE v IS NULL) AS cells,
           count(*) AS n
    FROM typed GROUP BY series_id, load_id
),
lcl AS (
    SELECT series_id, load_id,
           count(*) FILTER (WHERE valor < 0 OR valor > 0.2) AS out_of_range,
           count(DISTINCT ano) FILTER (WHERE ano NOT BETWEEN 2020 AND 2024) AS bad_years,
           count(*) - count(DISTINCT data) AS repeats
    FROM lclean GROUP BY series_id, load_id
),
lpass AS (
    SELECT a.series_id, a.load_id, a.loaded_at
    FROM lall a LEFT JOIN lcl c USING (series_id, load_id) LEFT JOIN lgaps g USING (series_id, load_id)
    WHERE a.malformed = 0 AND CAST(a.cells AS DOUBLE) / a.n <= 0.01 AND coalesce(c.out_of_range, 0) = 0
      AND coalesce(c.bad_years, 0) = 0 AND coalesce(c.repeats, 0) = 0 AND coalesce(g.max_gap <= 12, true)
),
lgood AS (
    SELECT series_id, load_id FROM lpass
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY loaded_at DESC, load_id DESC) = 1
),
complete AS (
    SELECT series_id, load_id, loaded_at, record_no, d AS data, v AS valor FROM typed
    WHERE status = 'valid' AND v IS NOT NULL
),
per_load AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY series_id, load_id, data ORDER BY record_no DESC) = 1
),
latest AS (
    SELECT series_id, data, valor, load_id, loaded_at FROM per_load
    QUALIFY row_number() OVER (PARTITION BY series_id, data ORDER BY loaded_at DESC, load_id DESC) = 1
),
-- Versions of each monthly rate: the month as merged right after each load that changed it.
vintages AS (
    WITH good AS (
        SELECT c.series_id, c.load_id, c.loaded_at, c.data, c.ano_mes, c.valor
        FROM lclean c JOIN lpass USING (series_id, load_id)
    ),
    changed AS (
        SELECT *, lag(valor) OVER (PARTITION BY series_id, data ORDER BY loaded_at, load_id) AS earlier
        FROM good QUALIFY earlier IS NULL OR earlier <> valor
    ),
    versions AS (
        SELECT DISTINCT series_id, ano_mes, load_id, loaded_at FROM changed
    ),
    merged AS (
        SELECT v.series_id, v.ano_mes, v.load_id, v.loaded_at, g.valor
        FROM versions v JOIN good g
          ON g.series_id = v.series_id AND g.ano_mes = v.ano_mes
         AND (g.loaded_at < v.loaded_at OR (g.loaded_at = v.loaded_at AND g.load_id <= v.load_id))
        QUALIFY row_number() OVER (PARTITION BY v.series_id, v.load_id, g.data ORDER BY g.loaded_at DESC, g.load_id DESC) = 1
    )
    SELECT series_id, ano_mes, load_id, (product(1 + valor / 100) - 1) * 100 AS taxa_acumulada_mensal,
           count(*) AS dias_uteis, loaded_at AS valid_from,
           lead(loaded_at) OVER (PARTITION BY series_id, ano_mes ORDER BY loaded_at, load_id) AS valid_to
    FROM merged GROUP BY series_id, ano_mes, load_id, loaded_at
)
