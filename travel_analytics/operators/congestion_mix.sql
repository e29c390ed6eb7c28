-- Share of each congestion band per route and weekday name (over `clean`).
WITH q AS (
    SELECT route_id, round_even(quantile_cont(travel_time_min, 0.33), 9) AS q33,
           round_even(quantile_cont(travel_time_min, 0.66), 9) AS q66
    FROM clean GROUP BY route_id
),
banded AS (
    SELECT c.route_id, c.day,
           CASE WHEN c.travel_time_min <= q.q33 THEN 'low'
                WHEN c.travel_time_min <= q.q66 THEN 'medium' ELSE 'high' END AS congestion_level
    FROM clean c JOIN q ON c.route_id = q.route_id
),
counts AS (SELECT route_id, day, congestion_level, count(*) AS rows FROM banded GROUP BY ALL)
SELECT route_id, day, congestion_level, rows,
       rows / sum(rows) OVER (PARTITION BY route_id, day) AS share
FROM counts
