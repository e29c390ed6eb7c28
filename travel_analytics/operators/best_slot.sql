-- Each route's label with the lowest exact mean travel time; ties to the earliest first
-- date, then the smaller label (over `clean`).
WITH g AS (
    SELECT route_id, departure, count(*) AS records, min(date) AS first_date,
           sum(CAST(round(travel_time_min * 100) AS HUGEINT)) AS t_sum
    FROM clean GROUP BY route_id, departure
)
SELECT route_id, departure, round_even(t_sum / records, 0) / 100.0 AS avg_travel_time_min
FROM g
QUALIFY row_number() OVER (PARTITION BY route_id
                           ORDER BY t_sum / records, first_date, departure COLLATE "binary") = 1
