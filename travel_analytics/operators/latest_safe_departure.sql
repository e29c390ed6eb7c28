-- Per route and quarter hour, the latest departure minute with at least ten weekday
-- readings of which nine in ten had arrived by then (over `clean`).
WITH timed AS (
    SELECT route_id, travel_time_min,
           CAST(split_part(departure, ':', 1) AS INTEGER) AS h, CAST(split_part(departure, ':', 2) AS INTEGER) AS m
    FROM (SELECT * FROM clean WHERE regexp_full_match(departure, '[0-9]{1,2}:[0-9]{1,2}') AND isodow(date) < 6)
),
wished AS (SELECT unnest(range(15, 1440, 15)) AS by_minute),
counted AS (
    SELECT route_id, by_minute, h * 60 + m AS minute, count(*) AS readings,
           count(*) FILTER (WHERE h * 60 + m + travel_time_min <= by_minute) AS on_time
    FROM timed, wished WHERE h <= 23 AND m <= 59
    GROUP BY ALL
)
SELECT route_id, printf('%02d:%02d', by_minute // 60, by_minute % 60) AS arrive_by,
       printf('%02d:%02d', minute // 60, minute % 60) AS depart_at, readings, on_time
FROM counted
WHERE readings >= 10 AND on_time * 10 >= readings * 9
QUALIFY row_number() OVER (PARTITION BY route_id, by_minute ORDER BY minute DESC) = 1
