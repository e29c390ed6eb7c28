-- Per route, year and month: days, complete days, rows and exact means (over `clean`).
WITH per_day AS (
    SELECT route_id, date, count(*) AS records,
           sum(CAST(round(travel_time_min * 100) AS HUGEINT)) AS t_sum,
           sum(CAST(round(jam_score * 100) AS HUGEINT)) AS s_sum
    FROM clean GROUP BY route_id, date
),
m AS (
    SELECT route_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           count(*) AS days, count(*) FILTER (WHERE records = 5) AS complete_days,
           CAST(sum(records) AS BIGINT) AS records, sum(t_sum) AS t_sum, sum(s_sum) AS s_sum
    FROM per_day GROUP BY ALL
)
SELECT route_id, year, month, days, complete_days, records,
       (t_sum // records + CASE WHEN 2 * (t_sum % records) > records
                                  OR (2 * (t_sum % records) = records AND (t_sum // records) % 2 = 1)
                                THEN 1 ELSE 0 END) / 100.0 AS avg_travel_time_min,
       (s_sum // records + CASE WHEN 2 * (s_sum % records) > records
                                  OR (2 * (s_sum % records) = records AND (s_sum // records) % 2 = 1)
                                THEN 1 ELSE 0 END) / 100.0 AS avg_jam_score
FROM m
