-- Delay between each load's request and its append.
SELECT l.load_id, l.series_id, r.requested_at, l.loaded_at,
       CAST(floor(epoch_us(l.loaded_at - r.requested_at) / 1e6) AS BIGINT) AS delay_seconds,
       floor(epoch_us(l.loaded_at - r.requested_at) / 1e6) > 86400 AS late,
       EXISTS (SELECT 1 FROM (SELECT DISTINCT l2.load_id, l2.series_id, l2.loaded_at, r2.requested_at
                              FROM recs l2 JOIN fetch_requests r2 ON r2.request_id = l2.load_id) o
               WHERE o.series_id = l.series_id AND o.load_id <> l.load_id
                 AND o.requested_at > r.requested_at AND o.loaded_at < l.loaded_at) AS overtaken
FROM (SELECT DISTINCT load_id, series_id, loaded_at FROM recs) l
LEFT JOIN fetch_requests r ON r.request_id = l.load_id
