-- Per route and month: score-100 probes and their median travel time against the route's baseline (over `clean`).
WITH stats AS (
    SELECT route_id, year(date) AS year, month(date) AS month,
           count(*) AS probes,
           count(*) FILTER (WHERE jam_score >= 100) AS free_flow_probes,
           quantile_cont(travel_time_min, 0.5) FILTER (WHERE jam_score >= 100) AS median_free_flow_min
    FROM clean
    GROUP BY route_id, year(date), month(date)
)
SELECT s.route_id, s.year, s.month, s.probes, s.free_flow_probes,
       s.free_flow_probes / s.probes AS free_flow_share,
       s.median_free_flow_min,
       coalesce(r.baseline_min, 9.0) AS baseline_min,
       s.median_free_flow_min - coalesce(r.baseline_min, 9.0) AS drift_min
FROM stats s LEFT JOIN routes r ON s.route_id = r.route_id
