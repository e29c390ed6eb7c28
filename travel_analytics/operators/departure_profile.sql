-- Mean travel time and score per route and label (over `clean`).
SELECT route_id, departure, avg(travel_time_min) AS avg_travel_time_min,
       avg(jam_score) AS avg_jam_score, count(*) AS records
FROM clean GROUP BY route_id, departure
