-- Clean rows whose logged score is more than 0.5 from the recomputed one (over `clean`).
WITH scored AS (
    SELECT c.route_id, c.date, c.departure, c.travel_time_min, c.jam_score,
           coalesce(r.baseline_min, 9.0) AS baseline_min
    FROM clean c LEFT JOIN routes r ON c.route_id = r.route_id
)
SELECT route_id, date, departure, travel_time_min, jam_score, baseline_min,
       round_even(least(baseline_min / travel_time_min * 100, 100.0), 1) AS expected_score
FROM scored
WHERE abs(CAST(jam_score AS DECIMAL(18, 6))
          - CAST(round_even(least(baseline_min / travel_time_min * 100, 100.0), 1) AS DECIMAL(18, 6))) > 0.5
