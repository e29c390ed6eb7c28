-- Routes by exact mean score ascending, ties to the smaller id; first twenty (over `clean`).
WITH per_route AS (
    SELECT route_id, count(*) AS records,
           sum(CAST(round(jam_score * 100) AS HUGEINT)) AS s_sum
    FROM clean GROUP BY route_id
)
SELECT CAST(row_number() OVER (ORDER BY s_sum / records, route_id) AS INTEGER) AS rank,
       route_id,
       (s_sum // records + CASE WHEN 2 * (s_sum % records) > records
                                  OR (2 * (s_sum % records) = records AND (s_sum // records) % 2 = 1)
                                THEN 1 ELSE 0 END) / 100.0 AS avg_jam_score,
       records
FROM per_route
QUALIFY rank <= 20
