-- Each route's last two raw rows by seq, oldest first (over `traffic_log`).
WITH distinct_rows AS (
    SELECT DISTINCT seq, route_id, date, day, departure, jam_score, travel_time FROM traffic_log
),
last_two AS (
    SELECT * FROM distinct_rows
    QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY seq DESC) <= 2
)
SELECT route_id, CAST(row_number() OVER (PARTITION BY route_id ORDER BY seq) AS INTEGER) AS position,
       seq, date, day, departure, jam_score, travel_time
FROM last_two
