-- Box-plot statistics per route and weekday, Monday to Friday (over `clean`).
WITH q AS (
    SELECT route_id, day, count(*) AS records,
           quantile_cont(travel_time_min, 0.25) AS q1, quantile_cont(travel_time_min, 0.5) AS med,
           quantile_cont(travel_time_min, 0.75) AS q3
    FROM clean WHERE day IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday')
    GROUP BY route_id, day
),
f AS (
    SELECT *, round_even(q1 - 1.5 * (q3 - q1), 9) AS lo, round_even(q3 + 1.5 * (q3 - q1), 9) AS hi FROM q
)
SELECT f.route_id, f.day, f.records, round_even(f.q1, 9) AS q1, round_even(f.med, 9) AS median,
       round_even(f.q3, 9) AS q3,
       min(c.travel_time_min) FILTER (WHERE c.travel_time_min >= f.lo) AS whisker_low,
       max(c.travel_time_min) FILTER (WHERE c.travel_time_min <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE c.travel_time_min < f.lo OR c.travel_time_min > f.hi) AS fliers
FROM f JOIN clean c ON c.route_id = f.route_id AND c.day = f.day
GROUP BY f.route_id, f.day, f.records, f.q1, f.med, f.q3
