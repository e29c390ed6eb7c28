-- Band cuts, quartiles and Tukey fences of each route's clean travel times (over `clean`).
WITH q AS (
    SELECT route_id, count(*) AS records,
           quantile_cont(travel_time_min, 0.33) AS q33, quantile_cont(travel_time_min, 0.66) AS q66,
           quantile_cont(travel_time_min, 0.25) AS q25, quantile_cont(travel_time_min, 0.75) AS q75
    FROM clean GROUP BY route_id
)
SELECT route_id, records,
       round_even(q33, 9) AS q33, round_even(q66, 9) AS q66,
       round_even(q25, 9) AS q25, round_even(q75, 9) AS q75,
       round_even(q25 - 1.5 * (q75 - q25), 9) AS low_fence,
       round_even(q75 + 1.5 * (q75 - q25), 9) AS high_fence
FROM q
