-- Per route: observed, complete, short and over-full days (over `daily`).
SELECT route_id, count(*) AS days,
       count(*) FILTER (WHERE records = 5) AS complete_days,
       count(*) FILTER (WHERE records < 5) AS short_days,
       count(*) FILTER (WHERE records > 5) AS over_days,
       (count(*) FILTER (WHERE records = 5)) / count(*) AS complete_share
FROM daily GROUP BY route_id
