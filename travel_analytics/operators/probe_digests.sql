-- A digest for every 08:40 row: the row and its route's previous row by seq.
WITH rows AS (
    SELECT DISTINCT seq, route_id, day, departure, jam_score, travel_time FROM traffic_log
),
ordered AS (
    SELECT *,
        lag(departure) OVER w AS p_departure, lag(travel_time) OVER w AS p_travel_time,
        lag(jam_score) OVER w AS p_jam_score, lag(seq) OVER w AS p_seq
    FROM rows WINDOW w AS (PARTITION BY route_id ORDER BY seq)
)
SELECT route_id, seq,
       'Route ' || route_id || ' Jam Scores (' || coalesce(day, '') || ')' AS subject,
       'Route ' || route_id || ' Traffic Update:' || chr(10) || chr(10)
       || CASE WHEN p_seq IS NULL THEN ''
               ELSE coalesce(p_departure, '') || ' -- Travel Time: ' || coalesce(p_travel_time, '')
                    || ' - Jam Score: ' || coalesce(p_jam_score, '') || chr(10) END
       || coalesce(departure, '') || ' -- Travel Time: ' || coalesce(travel_time, '')
       || ' - Jam Score: ' || coalesce(jam_score, '') || chr(10) AS body
FROM ordered
WHERE regexp_replace(departure, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') = '08:40'
