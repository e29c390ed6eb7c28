-- Travel-time and score statistics per route and weekday name (over `clean`).
SELECT route_id, day, count(*) AS records, avg(travel_time_min) AS avg_travel_time_min,
       min(travel_time_min) AS min_travel_time_min, max(travel_time_min) AS max_travel_time_min,
       avg(jam_score) AS avg_jam_score
FROM clean GROUP BY route_id, day
