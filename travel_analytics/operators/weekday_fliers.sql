-- Clean weekday rows outside their own route-and-weekday fences (over `clean`).
WITH q AS (
    SELECT route_id, day, quantile_cont(travel_time_min, 0.25) AS q1,
           quantile_cont(travel_time_min, 0.75) AS q3
    FROM clean WHERE day IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday')
    GROUP BY route_id, day
)
SELECT c.route_id, c.date, c.day, c.departure, c.travel_time_min
FROM clean c JOIN q ON c.route_id = q.route_id AND c.day = q.day
WHERE c.travel_time_min < round_even(q1 - 1.5 * (q3 - q1), 9)
   OR c.travel_time_min > round_even(q3 + 1.5 * (q3 - q1), 9)
