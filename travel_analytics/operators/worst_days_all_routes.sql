-- The fifty route-days with the highest rounded mean travel time (over `daily`).
SELECT CAST(row_number() OVER (ORDER BY avg_travel_time_min DESC, date, route_id) AS INTEGER) AS rank,
       route_id, date, day, avg_travel_time_min, avg_jam_score, records
FROM daily
QUALIFY rank <= 50
