-- Observation-log text rows for every accepted reply, scored with the route baseline.
WITH replies AS (
    SELECT DISTINCT ON (seq) seq, route_id, date, departure, body, TRY_CAST(body AS JSON) AS doc
    FROM probe_responses
),
accepted AS (
    SELECT r.*, TRY_CAST(json_extract(doc, '$.rows[0].elements[0].duration_in_traffic.value') AS BIGINT) AS dur,
           coalesce(rt.baseline_min, 9.0) AS baseline
    FROM replies r LEFT JOIN routes rt ON r.route_id = rt.route_id
    WHERE NOT (departure IS NULL
               OR regexp_replace(departure, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') = '')
      AND doc IS NOT NULL AND json_type(doc) = 'OBJECT'
),
scored AS (
    SELECT *, dur / 60.0 AS minutes FROM accepted WHERE dur IS NOT NULL AND dur <> 0
),
rounded AS (
    SELECT *, round_even(least(baseline / minutes * 100, 100.0), 1) AS s,
           round_even(minutes, 2) AS t
    FROM scored
)
SELECT seq, route_id, strftime(date, '%Y-%m-%d') AS date, dayname(date) AS day, departure,
       CASE WHEN s = trunc(s) THEN CAST(CAST(s AS BIGINT) AS VARCHAR)
            ELSE rtrim(CAST(CAST(s AS DECIMAL(18, 1)) AS VARCHAR), '0') END AS jam_score,
       CASE WHEN t = trunc(t) THEN CAST(CAST(t AS BIGINT) AS VARCHAR)
            ELSE rtrim(CAST(CAST(t AS DECIMAL(18, 2)) AS VARCHAR), '0') END AS travel_time
FROM rounded
