-- Prepared rows: clean rows with clock, calendar, completeness, deviation, band and
-- outlier features; statistics per route over all its clean rows (over `clean`).
WITH stats AS (
    SELECT route_id,
           sum(CAST(round(travel_time_min * 100) AS HUGEINT)) / count(*) AS mean_h,
           round_even(quantile_cont(travel_time_min, 0.33), 9) AS q33,
           round_even(quantile_cont(travel_time_min, 0.66), 9) AS q66,
           quantile_cont(travel_time_min, 0.25) AS q25,
           quantile_cont(travel_time_min, 0.75) AS q75
    FROM clean GROUP BY route_id
),
day_means AS (
    SELECT route_id, day, sum(CAST(round(travel_time_min * 100) AS HUGEINT)) / count(*) AS day_h
    FROM clean GROUP BY route_id, day
),
ranks AS (
    SELECT route_id, departure,
           CAST(dense_rank() OVER (PARTITION BY route_id ORDER BY departure COLLATE "binary") AS INTEGER)
               AS departure_slot_rank
    FROM (SELECT DISTINCT route_id, departure FROM clean)
),
rows AS (
    SELECT c.*, count(*) OVER (PARTITION BY c.route_id, c.date) AS records_that_day,
           CASE WHEN regexp_full_match(c.departure, '[0-9]{1,2}:[0-9]{1,2}')
                     AND TRY_CAST(split_part(c.departure, ':', 1) AS INTEGER) <= 23
                     AND TRY_CAST(split_part(c.departure, ':', 2) AS INTEGER) <= 59
                THEN TRY_CAST(split_part(c.departure, ':', 1) AS INTEGER) END AS h,
           CASE WHEN regexp_full_match(c.departure, '[0-9]{1,2}:[0-9]{1,2}')
                     AND TRY_CAST(split_part(c.departure, ':', 1) AS INTEGER) <= 23
                     AND TRY_CAST(split_part(c.departure, ':', 2) AS INTEGER) <= 59
                THEN TRY_CAST(split_part(c.departure, ':', 2) AS INTEGER) END AS m
    FROM clean c
)
SELECT r.route_id, r.date, r.departure, r.seq, r.day, r.jam_score, r.travel_time_min,
       CAST(r.h * 60 + r.m AS INTEGER) AS departure_minutes,
       CAST(r.h AS INTEGER) AS departure_hour,
       k.departure_slot_rank,
       CAST(isodow(r.date) - 1 AS INTEGER) AS day_of_week_num,
       isodow(r.date) >= 6 AS is_weekend,
       CAST(year(r.date) AS INTEGER) AS year,
       CAST(month(r.date) AS INTEGER) AS month,
       monthname(r.date) AS month_name,
       CAST(week(r.date) AS INTEGER) AS week_of_year,
       CAST(quarter(r.date) AS INTEGER) AS quarter,
       r.records_that_day,
       r.records_that_day = 5 AS is_complete_day,
       round_even(round(r.travel_time_min * 100) - d.day_h, 0) / 100.0 AS travel_time_vs_day_avg,
       round_even(round(r.travel_time_min * 100) - s.mean_h, 0) / 100.0 AS travel_time_vs_overall_avg,
       CASE WHEN r.travel_time_min <= s.q33 THEN 'low'
            WHEN r.travel_time_min <= s.q66 THEN 'medium' ELSE 'high' END AS congestion_level,
       r.travel_time_min < round_even(s.q25 - 1.5 * (s.q75 - s.q25), 9)
           OR r.travel_time_min > round_even(s.q75 + 1.5 * (s.q75 - s.q25), 9) AS travel_time_outlier
FROM rows r
JOIN stats s ON r.route_id = s.route_id
JOIN day_means d ON r.route_id = d.route_id AND r.day = d.day
JOIN ranks k ON r.route_id = k.route_id AND r.departure = k.departure
