-- Mean raw travel time per route and logged label with a 95% normal interval.
WITH vals AS (
    SELECT route_id, departure,
        regexp_replace(travel_time, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS t_text
    FROM traffic_log
),
nums AS (
    SELECT route_id, departure,
        CASE WHEN regexp_full_match(t_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_text AS DOUBLE) END AS t
    FROM vals
),
g AS (
    SELECT route_id, departure, count(*) AS n, avg(t) AS m, stddev_samp(t) AS sd
    FROM nums WHERE t IS NOT NULL AND isfinite(t) GROUP BY route_id, departure
)
SELECT route_id, departure, n, m AS avg_travel_time_min,
       CASE WHEN n >= 2 THEN m - 1.96 * sd / sqrt(n) END AS ci_low,
       CASE WHEN n >= 2 THEN m + 1.96 * sd / sqrt(n) END AS ci_high
FROM g
