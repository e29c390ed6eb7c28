-- Per request, the latest reply with a positive duration and the number of attempts.
WITH replies AS (
    SELECT DISTINCT ON (seq) seq, route_id, date,
           regexp_replace(departure, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS departure,
           fetched_at,
           TRY_CAST(json_extract(TRY_CAST(body AS JSON), '$.rows[0].elements[0].duration_in_traffic.value') AS BIGINT) AS duration_s
    FROM probe_responses
),
requests AS (SELECT * FROM replies WHERE departure IS NOT NULL AND departure <> ''),
attempts AS (SELECT route_id, date, departure, count(*) AS attempts FROM requests GROUP BY ALL),
best AS (
    SELECT * FROM requests WHERE duration_s > 0
    QUALIFY row_number() OVER (PARTITION BY route_id, date, departure ORDER BY seq DESC) = 1
)
SELECT b.route_id, b.date, b.departure, b.seq, b.fetched_at, b.duration_s, a.attempts
FROM best b JOIN attempts a USING (route_id, date, departure)
