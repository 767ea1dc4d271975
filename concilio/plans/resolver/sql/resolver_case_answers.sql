WITH entries AS (
    SELECT first_call_id, outcome, ok_call_id,
           unnest(json_extract(CASE WHEN json_valid(request) THEN request END, '$[*]')) AS entry
    FROM resolver_retry_outcomes
    JOIN service_calls ON call_id = first_call_id
), asked AS (
    SELECT *, json_extract_string(entry, '$.brand_raw') AS brand_raw,
           json_extract_string(entry, '$.advertiser_raw') AS advertiser_raw,
           TRY_CAST(json_extract_string(entry, '$.id') AS BIGINT) AS id
    FROM entries
    WHERE json_type(entry) = 'OBJECT'
)
SELECT brand_raw, advertiser_raw, outcome,
       CASE WHEN outcome = 'ok' THEN ai_brand ELSE '' END AS ai_brand,
       CASE WHEN outcome = 'ok' THEN ai_advertiser ELSE 'unknown' END AS ai_advertiser,
       CASE WHEN outcome = 'ok' THEN confidence ELSE 0 END AS confidence,
       CASE WHEN outcome = 'ok' THEN reason ELSE 'retry_failed' END AS reason,
       sources
FROM asked
LEFT JOIN resolver_reply_items ON call_id = ok_call_id AND case_id = id
QUALIFY row_number() OVER (PARTITION BY brand_raw, advertiser_raw ORDER BY first_call_id DESC, id, item_no) = 1
