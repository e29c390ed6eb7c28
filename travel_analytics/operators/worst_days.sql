-- Each route's eight days with the highest rounded mean travel time (over `daily`).
SELECT route_id, rank, date, day, avg_travel_time_min, avg_jam_score
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY route_id
                                      ORDER BY avg_travel_time_min DESC, date) AS INTEGER) AS rank
    FROM daily
)
WHERE rank <= 8
