-- Daily summary over clean observations (registered as the view `clean`).
-- Means are exact: sums of hundredths divided once, rounded half-to-even.
WITH sums AS (
    SELECT route_id, date, count(*) AS records,
        sum(CAST(round(travel_time_min * 100) AS HUGEINT)) AS t_sum,
        sum(CAST(round(jam_score * 100) AS HUGEINT)) AS s_sum,
        min(travel_time_min) AS t_min, max(travel_time_min) AS t_max,
        min(jam_score) AS s_min, max(jam_score) AS s_max
    FROM clean
    GROUP BY route_id, date
),
halves AS (
    SELECT *,
        t_sum // records AS tq, t_sum % records AS tr,
        s_sum // records AS sq, s_sum % records AS sr
    FROM sums
)
SELECT route_id, date, dayname(date) AS day, records,
    (tq + CASE WHEN 2 * tr > records OR (2 * tr = records AND tq % 2 = 1) THEN 1 ELSE 0 END) / 100.0
        AS avg_travel_time_min,
    round_even(t_min, 2) AS min_travel_time_min,
    round_even(t_max, 2) AS max_travel_time_min,
    (sq + CASE WHEN 2 * sr > records OR (2 * sr = records AND sq % 2 = 1) THEN 1 ELSE 0 END) / 100.0
        AS avg_jam_score,
    round_even(s_min, 2) AS min_jam_score,
    round_even(s_max, 2) AS max_jam_score,
    records = 5 AS is_complete_day,
    isodow(date) - 1 AS day_of_week_num,
    year(date) AS year,
    month(date) AS month,
    week(date) AS week_of_year
FROM halves
