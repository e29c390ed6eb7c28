-- Current probe reading beside the clean logged observation of the same request (over `clean`).
WITH replies AS (
    SELECT DISTINCT ON (seq) seq, route_id, date,
           regexp_replace(departure, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS departure,
           TRY_CAST(json_extract(TRY_CAST(body AS JSON), '$.rows[0].elements[0].duration_in_traffic.value') AS BIGINT) AS duration_s
    FROM probe_responses
),
latest AS (
    SELECT * FROM replies WHERE departure IS NOT NULL AND departure <> '' AND duration_s > 0
    QUALIFY row_number() OVER (PARTITION BY route_id, date, departure ORDER BY seq DESC) = 1
),
both_sides AS (
    SELECT l.route_id, l.date, l.departure, l.seq AS probe_seq, c.seq AS log_seq,
           round_even(l.duration_s / 60.0, 2) AS probe_min, c.travel_time_min AS log_min
    FROM latest l JOIN clean c USING (route_id, date, departure)
)
SELECT *, round_even(CAST(log_min AS DECIMAL(18, 6)) - CAST(probe_min AS DECIMAL(18, 6)), 2)::DOUBLE AS diff_min,
       round_even(CAST(log_min AS DECIMAL(18, 6)) - CAST(probe_min AS DECIMAL(18, 6)), 2) = 0 AS matches
FROM both_sides
