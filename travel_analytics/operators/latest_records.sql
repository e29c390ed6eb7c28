-- Each route's twelve newest clean rows by date, then label, descending (over `clean`).
SELECT route_id, rank, date, day, departure, jam_score, travel_time_min
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY route_id
                                      ORDER BY date DESC, departure DESC) AS INTEGER) AS rank
    FROM clean
)
WHERE rank <= 12
