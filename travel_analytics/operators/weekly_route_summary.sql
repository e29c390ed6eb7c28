-- Per route, calendar year and ISO week of the daily table (over `daily`).
SELECT route_id, year, week_of_year, count(*) AS days, CAST(sum(records) AS BIGINT) AS records,
       avg(avg_travel_time_min) AS avg_travel_time_min,
       min(min_travel_time_min) AS min_travel_time_min, max(max_travel_time_min) AS max_travel_time_min
FROM daily GROUP BY route_id, year, week_of_year
