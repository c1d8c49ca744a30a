-- Service address of every request attempt under the default base.
SELECT request_id,
       replace('https://api.example.org/series/{series}/values', '{series}',
               CAST(series_id AS VARCHAR))
       || '?formato=json&dataInicial=' || date_from || '&dataFinal=' || date_to AS url
FROM fetch_requests
