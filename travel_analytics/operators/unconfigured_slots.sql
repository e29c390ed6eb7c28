-- Clean labels of configured routes that the configuration does not list (over `clean`).
WITH configured AS (
    SELECT DISTINCT route_id,
           regexp_replace(departure, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS departure
    FROM route_slots
)
SELECT c.route_id, c.departure, count(*) AS records
FROM clean c
WHERE c.route_id IN (SELECT route_id FROM route_slots)
  AND NOT EXISTS (SELECT 1 FROM configured k WHERE k.route_id = c.route_id AND k.departure = c.departure)
GROUP BY c.route_id, c.departure
