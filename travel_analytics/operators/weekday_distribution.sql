-- Counts of each parsed raw travel time per route and logged weekday, replays included.
WITH vals AS (
    SELECT route_id, day,
        regexp_replace(travel_time, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS t_text
    FROM traffic_log
),
nums AS (
    SELECT route_id, day,
        CASE WHEN regexp_full_match(t_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_text AS DOUBLE) END AS travel_time_min
    FROM vals
)
SELECT route_id, day, travel_time_min, count(*) AS rows
FROM nums WHERE travel_time_min IS NOT NULL AND isfinite(travel_time_min)
GROUP BY route_id, day, travel_time_min
