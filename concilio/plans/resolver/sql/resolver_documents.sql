SELECT *, coalesce(nullif(regexp_extract(reply, '(?s)\[.*\]'), ''), regexp_extract(reply, '(?s)\{.*\}')) AS span,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN NULL
            WHEN json_valid(reply) THEN reply
            WHEN json_valid(span) THEN span END AS document
FROM service_calls
WHERE service = 'resolver'
