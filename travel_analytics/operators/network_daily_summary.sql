-- Per date across routes: routes, complete routes, rows and exact mean score (over `clean`).
WITH per_day AS (
    SELECT date, route_id, count(*) AS records,
           sum(CAST(round(jam_score * 100) AS HUGEINT)) AS s_sum
    FROM clean GROUP BY date, route_id
),
net AS (
    SELECT date, count(*) AS routes, count(*) FILTER (WHERE records = 5) AS complete_routes,
           sum(records) AS records, sum(s_sum) AS s_sum
    FROM per_day GROUP BY date
)
SELECT date, routes, complete_routes, CAST(records AS BIGINT) AS records,
       (s_sum // records + CASE WHEN 2 * (s_sum % records) > records
                                  OR (2 * (s_sum % records) = records AND (s_sum // records) % 2 = 1)
                                THEN 1 ELSE 0 END) / 100.0 AS avg_jam_score
FROM net
