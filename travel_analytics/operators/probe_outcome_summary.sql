-- Per route: distinct replies, accepted ones and one count per reject reason.
WITH replies AS (
    SELECT DISTINCT ON (seq) seq, route_id, departure, TRY_CAST(body AS JSON) AS doc FROM probe_responses
),
c AS (
    SELECT route_id,
        CASE WHEN departure IS NULL
                  OR regexp_replace(departure, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') = ''
                  THEN 'missing_slot'
             WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'not_json'
             WHEN TRY_CAST(json_extract(doc, '$.rows[0].elements[0].duration_in_traffic.value') AS BIGINT) IS NULL
                  THEN 'no_duration'
             WHEN TRY_CAST(json_extract(doc, '$.rows[0].elements[0].duration_in_traffic.value') AS BIGINT) = 0
                  THEN 'zero_duration'
        END AS reason
    FROM replies
)
SELECT route_id, count(*) AS responses, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'missing_slot') AS missing_slot,
       count(*) FILTER (WHERE reason = 'not_json') AS not_json,
       count(*) FILTER (WHERE reason = 'no_duration') AS no_duration,
       count(*) FILTER (WHERE reason = 'zero_duration') AS zero_duration
FROM c GROUP BY route_id
