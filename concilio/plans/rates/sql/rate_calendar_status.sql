WITH tried AS (
    SELECT week_date, count(call_id) AS n_calls, count(*) FILTER (succeeded) AS n_good,
           last(payload ORDER BY called_at, call_id) AS payload
    FROM rate_mondays
    LEFT JOIN rate_payloads ON service = 'rates_historical' AND request = week_date::VARCHAR
    GROUP BY week_date
)
SELECT week_date, n_calls, n_good,
       CASE WHEN n_good > 0 THEN 'ok' WHEN n_calls = 0 THEN 'missing' ELSE 'failed' END AS status,
       CASE WHEN n_good = 0 THEN TRY_CAST(json_extract_string(payload, '$.error.code') AS INT) END AS error_code,
       CASE WHEN n_good = 0 THEN json_extract_string(payload, '$.error.info') END AS error_info
FROM tried
