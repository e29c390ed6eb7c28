-- Every configured slot marked ok, missing or malformed.
WITH trimmed AS (
    SELECT route_id, departure, enabled,
           regexp_replace(departure, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS label
    FROM route_slots
)
SELECT route_id, departure, enabled,
       CASE WHEN departure IS NULL OR label = '' THEN 'missing'
            WHEN regexp_full_match(label, '[0-9]{1,2}:[0-9]{2}')
                 AND TRY_CAST(split_part(label, ':', 1) AS INTEGER) <= 23
                 AND TRY_CAST(split_part(label, ':', 2) AS INTEGER) <= 59 THEN 'ok'
            ELSE 'malformed' END AS status
FROM trimmed
