-- Log routes absent from the routes table, with distinct rows and seq range.
SELECT route_id, count(DISTINCT seq) AS rows, min(seq) AS first_seq, max(seq) AS last_seq
FROM traffic_log
WHERE route_id NOT IN (SELECT route_id FROM routes)
GROUP BY route_id
