-- Least-squares line of score on travel time per route; null when every travel time is equal
-- (over `clean`).
SELECT route_id, count(*) AS n,
       CASE WHEN min(travel_time_min) < max(travel_time_min)
            THEN regr_slope(jam_score, travel_time_min) END AS slope,
       CASE WHEN min(travel_time_min) < max(travel_time_min)
            THEN regr_intercept(jam_score, travel_time_min) END AS intercept
FROM clean GROUP BY route_id
