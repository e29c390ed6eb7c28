-- Per route means where non-numeric cells count as zero; replays once.
WITH rows AS (SELECT DISTINCT ON (seq) * FROM traffic_log),
vals AS (
    SELECT route_id,
        regexp_replace(travel_time, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS t_text,
        regexp_replace(jam_score, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS s_text
    FROM rows
),
nums AS (
    SELECT route_id,
        CASE WHEN regexp_full_match(t_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_text AS DOUBLE) END AS t,
        CASE WHEN regexp_full_match(s_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(s_text AS DOUBLE) END AS s
    FROM vals
)
SELECT route_id, count(*) AS rows,
       avg(CASE WHEN t IS NOT NULL AND isfinite(t) THEN t ELSE 0 END) AS avg_travel_time_min,
       avg(CASE WHEN s IS NOT NULL AND isfinite(s) THEN s ELSE 0 END) AS avg_jam_score
FROM nums GROUP BY route_id
