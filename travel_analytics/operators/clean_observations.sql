-- Clean observations: strict dates, trimmed labels, finite positive measures,
-- and per (route_id, date, departure) the valid row with the largest seq.
WITH parsed AS (
    SELECT
        route_id,
        seq,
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
    SELECT route_id, seq, date, departure,
        CASE WHEN regexp_full_match(s_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(s_text AS DOUBLE) END AS jam_score,
        CASE WHEN regexp_full_match(t_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_text AS DOUBLE) END AS travel_time_min
    FROM parsed
),
valid AS (
    SELECT * FROM typed
    WHERE date IS NOT NULL
      AND jam_score IS NOT NULL AND isfinite(jam_score) AND jam_score > 0
      AND travel_time_min IS NOT NULL AND isfinite(travel_time_min) AND travel_time_min > 0
)
SELECT route_id, date, departure, seq, dayname(date) AS day, jam_score, travel_time_min
FROM valid
QUALIFY row_number() OVER (PARTITION BY route_id, date, departure ORDER BY seq DESC) = 1
