-- Per route, raw rows by the first reason cleaning removes them, or kept.
WITH parsed AS (
    SELECT route_id, seq,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN TRY_CAST(printf('%04d-%02d-%02d',
                                  CAST(split_part(date, '-', 1) AS INTEGER),
                                  CAST(split_part(date, '-', 2) AS INTEGER),
                                  CAST(split_part(date, '-', 3) AS INTEGER)) AS DATE)
        END AS d,
        CASE WHEN departure IS NULL
                  OR regexp_replace(departure, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') = ''
             THEN 'nan'
             ELSE regexp_replace(departure, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g')
        END AS dep,
        regexp_replace(jam_score, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS s_text,
        regexp_replace(travel_time, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS t_text
    FROM traffic_log
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(s_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(s_text AS DOUBLE) END AS s,
        CASE WHEN regexp_full_match(t_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_text AS DOUBLE) END AS t
    FROM parsed
),
reasons AS (
    SELECT route_id, seq, d, dep,
        CASE WHEN d IS NULL THEN 'bad_date'
             WHEN s IS NULL OR t IS NULL OR NOT isfinite(s) OR NOT isfinite(t) THEN 'bad_measure'
             WHEN s <= 0 OR t <= 0 THEN 'non_positive' END AS reason
    FROM typed
),
ranked AS (
    SELECT route_id, CASE WHEN reason IS NOT NULL THEN reason
                          WHEN row_number() OVER (PARTITION BY route_id, d, dep, reason IS NULL
                                                  ORDER BY seq DESC) = 1 THEN 'kept'
                          ELSE 'superseded' END AS reason
    FROM reasons
)
SELECT route_id, reason, count(*) AS rows FROM ranked GROUP BY route_id, reason
