-- Every raw row with the 0-based binary-order position of its logged weekday text; null -1.
WITH dict AS (
    SELECT day, CAST(row_number() OVER (ORDER BY day COLLATE "binary") - 1 AS INTEGER) AS day_num
    FROM (SELECT DISTINCT day FROM traffic_log WHERE day IS NOT NULL)
)
SELECT t.seq, t.route_id, t.day, coalesce(d.day_num, -1) AS day_num
FROM traffic_log t LEFT JOIN dict d ON t.day = d.day
