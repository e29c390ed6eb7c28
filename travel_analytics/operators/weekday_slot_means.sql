-- Mean travel time per route, weekday name and label (over `clean`).
SELECT route_id, day, departure, avg(travel_time_min) AS avg_travel_time_min, count(*) AS records
FROM clean GROUP BY route_id, day, departure
