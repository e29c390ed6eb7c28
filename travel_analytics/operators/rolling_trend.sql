-- Trailing seven-row mean of each route's rounded daily means (over `daily`).
SELECT route_id, date, avg_travel_time_min,
       avg(avg_travel_time_min) OVER (PARTITION BY route_id ORDER BY date
                                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_travel_time_min
FROM daily
