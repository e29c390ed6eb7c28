-- Per route and month seen in 2024 and 2025: rows and rounded exact means, and the change
-- (over `clean`).
WITH m AS (
    SELECT route_id, CAST(month(date) AS INTEGER) AS month,
           count(*) FILTER (WHERE year(date) = 2024) AS records_2024,
           count(*) FILTER (WHERE year(date) = 2025) AS records_2025,
           sum(CAST(round(travel_time_min * 100) AS HUGEINT)) FILTER (WHERE year(date) = 2024) AS a,
           sum(CAST(round(travel_time_min * 100) AS HUGEINT)) FILTER (WHERE year(date) = 2025) AS b
    FROM clean GROUP BY ALL
),
r AS (
    SELECT *,
        a // records_2024 + CASE WHEN 2 * (a % records_2024) > records_2024
                                   OR (2 * (a % records_2024) = records_2024 AND (a // records_2024) % 2 = 1)
                                 THEN 1 ELSE 0 END AS ha,
        b // records_2025 + CASE WHEN 2 * (b % records_2025) > records_2025
                                   OR (2 * (b % records_2025) = records_2025 AND (b // records_2025) % 2 = 1)
                                 THEN 1 ELSE 0 END AS hb
    FROM m WHERE records_2024 > 0 AND records_2025 > 0
)
SELECT route_id, month, records_2024, records_2025, ha / 100.0 AS avg_2024, hb / 100.0 AS avg_2025,
       (hb - ha) / 100.0 AS change
FROM r
