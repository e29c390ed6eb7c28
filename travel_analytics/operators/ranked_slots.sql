-- Labels of each route from fastest to slowest mean travel time; ties to the earliest
-- first date, then the smaller label (over `clean`).
WITH per_slot AS (
    SELECT route_id, departure, count(*) AS records, min(date) AS first_date,
           sum(CAST(round(travel_time_min * 100) AS HUGEINT)) AS t_sum,
           sum(CAST(round(jam_score * 100) AS HUGEINT)) AS s_sum
    FROM clean GROUP BY route_id, departure
)
SELECT route_id,
       CAST(row_number() OVER (PARTITION BY route_id
                               ORDER BY t_sum / records, first_date, departure) AS INTEGER) AS rank,
       departure,
       round_even(t_sum / records, 0) / 100.0 AS avg_travel_time_min,
       round_even(s_sum / records / 10.0, 0) / 10.0 AS avg_jam_score,
       records
FROM per_slot
