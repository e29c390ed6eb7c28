-- Clean rows strictly outside their route's Tukey fences (over `clean`).
WITH q AS (
    SELECT route_id, quantile_cont(travel_time_min, 0.25) AS q25,
           quantile_cont(travel_time_min, 0.75) AS q75
    FROM clean GROUP BY route_id
)
SELECT c.route_id, c.date, c.departure, c.travel_time_min, c.jam_score
FROM clean c JOIN q ON c.route_id = q.route_id
WHERE c.travel_time_min < round_even(q25 - 1.5 * (q75 - q25), 9)
   OR c.travel_time_min > round_even(q75 + 1.5 * (q75 - q25), 9)
