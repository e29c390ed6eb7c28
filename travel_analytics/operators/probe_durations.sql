-- In-traffic duration of every distinct reply, in seconds and minutes.
WITH replies AS (
    SELECT DISTINCT ON (seq) seq, route_id, date, departure, body FROM probe_responses
)
SELECT seq, route_id, date, departure,
       TRY_CAST(json_extract(TRY_CAST(body AS JSON), '$.rows[0].elements[0].duration_in_traffic.value') AS BIGINT)
           AS duration_s,
       TRY_CAST(json_extract(TRY_CAST(body AS JSON), '$.rows[0].elements[0].duration_in_traffic.value') AS BIGINT) / 60.0
           AS duration_min
FROM replies
