-- Replies that yield no log row, with the first reason that applies.
WITH replies AS (
    SELECT DISTINCT ON (seq) seq, route_id, date, departure, body,
           TRY_CAST(body AS JSON) AS doc
    FROM probe_responses
),
classified AS (
    SELECT *,
        TRY_CAST(json_extract(doc, '$.rows[0].elements[0].duration_in_traffic.value') AS BIGINT) AS dur,
        CASE WHEN departure IS NULL
                  OR regexp_replace(departure, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') = ''
                  THEN 'missing_slot'
             WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'not_json'
        END AS first_reason
    FROM replies
)
SELECT seq, route_id, date, departure,
       coalesce(first_reason, CASE WHEN dur IS NULL THEN 'no_duration'
                                   WHEN dur = 0 THEN 'zero_duration' END) AS reason
FROM classified
WHERE coalesce(first_reason, CASE WHEN dur IS NULL THEN 'no_duration'
                                  WHEN dur = 0 THEN 'zero_duration' END) IS NOT NULL
