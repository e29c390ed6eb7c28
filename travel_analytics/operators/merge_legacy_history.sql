-- The daily summary, and the same statistics over the older log for route-dates it lacks (over `daily`).
WITH cells AS (
    SELECT route_id, string_split(date, '-') AS d, date,
           regexp_replace(travel_time_min, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS t_text,
           regexp_replace(jam_score, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS s_text
    FROM legacy_log WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
),
readings AS (
    SELECT route_id, TRY_CAST(printf('%04d-%02d-%02d', CAST(d[1] AS INTEGER), CAST(d[2] AS INTEGER),
                                     CAST(d[3] AS INTEGER)) AS DATE) AS date,
           TRY_CAST(t_text AS DECIMAL(30, 6)) AS t, TRY_CAST(s_text AS DECIMAL(30, 6)) AS s
    FROM cells
),
older AS (
    SELECT route_id, date, dayname(date) AS day, count(*) AS records,
           CAST(round_even(sum(t) / count(*), 2) AS DOUBLE), CAST(round_even(min(t), 2) AS DOUBLE),
           CAST(round_even(max(t), 2) AS DOUBLE), CAST(round_even(sum(s) / count(*), 2) AS DOUBLE),
           CAST(round_even(min(s), 2) AS DOUBLE), CAST(round_even(max(s), 2) AS DOUBLE), 'legacy'
    FROM readings AS r
    WHERE date IS NOT NULL AND t > 0 AND s > 0
      AND NOT EXISTS (SELECT 1 FROM daily AS k WHERE k.route_id = r.route_id AND k.date = r.date)
    GROUP BY route_id, date
)
SELECT route_id, date, day, records, avg_travel_time_min, min_travel_time_min, max_travel_time_min,
       avg_jam_score, min_jam_score, max_jam_score, 'log' AS source
FROM daily
UNION ALL
SELECT * FROM older
