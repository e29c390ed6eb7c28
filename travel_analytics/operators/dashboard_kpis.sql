-- Per route headline figures: rows, dates, exact means, outliers and best slot (over `clean`).
WITH q AS (
    SELECT route_id, count(*) AS records, min(date) AS first_date, max(date) AS last_date,
           sum(CAST(round(travel_time_min * 100) AS HUGEINT)) AS t_sum,
           sum(CAST(round(jam_score * 100) AS HUGEINT)) AS s_sum,
           quantile_cont(travel_time_min, 0.25) AS q25, quantile_cont(travel_time_min, 0.75) AS q75
    FROM clean GROUP BY route_id
),
outliers AS (
    SELECT c.route_id, count(*) FILTER (
               WHERE c.travel_time_min < round_even(q.q25 - 1.5 * (q.q75 - q.q25), 9)
                  OR c.travel_time_min > round_even(q.q75 + 1.5 * (q.q75 - q.q25), 9)) AS outliers
    FROM clean c JOIN q ON c.route_id = q.route_id GROUP BY c.route_id
),
slots AS (
    SELECT route_id, departure, count(*) AS n, min(date) AS first_date,
           sum(CAST(round(travel_time_min * 100) AS HUGEINT)) AS t_sum
    FROM clean GROUP BY route_id, departure
),
best AS (
    SELECT route_id, departure AS best_slot, round_even(t_sum / n, 0) / 100.0 AS best_slot_avg_travel_time_min
    FROM slots
    QUALIFY row_number() OVER (PARTITION BY route_id
                               ORDER BY t_sum / n, first_date, departure COLLATE "binary") = 1
)
SELECT q.route_id, q.records, q.first_date, q.last_date,
       round_even(q.t_sum / q.records, 0) / 100.0 AS avg_travel_time_min,
       round_even(q.s_sum / q.records / 10.0, 0) / 10.0 AS avg_jam_score,
       o.outliers, b.best_slot, b.best_slot_avg_travel_time_min
FROM q JOIN outliers o ON q.route_id = o.route_id LEFT JOIN best b ON q.route_id = b.route_id
