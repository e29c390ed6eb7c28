-- Valid readings replaced by a later valid reading of the same key, with the winner.
WITH parsed AS (
    SELECT route_id, seq,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN TRY_CAST(printf('%04d-%02d-%02d',
                                  CAST(split_part(date, '-', 1) AS INTEGER),
                                  CAST(split_part(date, '-', 2) AS INTEGER),
                                  CAST(split_part(date, '-', 3) AS INTEGER)) AS DATE)
        END AS date,
        CASE WHEN departure IS NULL
                  OR regexp_replace(departure, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') = ''
             THEN 'nan'
             ELSE regexp_replace(departure, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g')
        END AS departure,
        regexp_replace(jam_score, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS s_text,
        regexp_replace(travel_time, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS t_text
    FROM traffic_log
),
typed AS (
    SELECT DISTINCT route_id, seq, date, departure,
        CASE WHEN regexp_full_match(s_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(s_text AS DOUBLE) END AS s,
        CASE WHEN regexp_full_match(t_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_text AS DOUBLE) END AS travel_time_min
    FROM parsed
),
valid AS (
    SELECT * FROM typed
    WHERE date IS NOT NULL AND isfinite(s) AND isfinite(travel_time_min) AND s > 0 AND travel_time_min > 0
),
with_winner AS (
    SELECT *, max(seq) OVER k AS winner_seq, arg_max(travel_time_min, seq) OVER k AS winner_travel_time_min
    FROM valid WINDOW k AS (PARTITION BY route_id, date, departure)
)
SELECT route_id, date, departure, seq, travel_time_min, winner_seq, winner_travel_time_min
FROM with_winner WHERE seq < winner_seq
