-- Expected weekday probes over each route's clean span with no clean row (over `clean`).
WITH spans AS (SELECT route_id, min(date) AS first, max(date) AS last FROM clean GROUP BY route_id),
slots AS (
    SELECT DISTINCT route_id, label AS departure FROM (
        SELECT route_id, enabled,
               regexp_replace(departure, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS label
        FROM route_slots)
    WHERE enabled AND regexp_full_match(label, '[0-9]{1,2}:[0-9]{2}')
      AND TRY_CAST(split_part(label, ':', 1) AS INTEGER) <= 23
      AND TRY_CAST(split_part(label, ':', 2) AS INTEGER) <= 59
),
dates AS (
    SELECT route_id, CAST(d AS DATE) AS date
    FROM spans, generate_series(CAST(first AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 DAY) g(d)
    WHERE isodow(CAST(d AS DATE)) <= 5
)
SELECT d.route_id, d.date, s.departure
FROM dates d JOIN slots s ON d.route_id = s.route_id
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.route_id = d.route_id AND c.date = d.date
                                          AND c.departure = s.departure)
