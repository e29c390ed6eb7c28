-- One row per seq, values exactly as logged.
SELECT DISTINCT seq, route_id, date, day, departure, jam_score, travel_time FROM traffic_log
