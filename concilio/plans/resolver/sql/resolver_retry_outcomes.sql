WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY request ORDER BY called_at, call_id) - 1 AS attempt,
           coalesce(json_type(document) = 'ARRAY', false) AS succeeded,
           nullif(TRY_CAST(regexp_extract(reply, '"retryDelay": *"([0-9]+)s"', 1) AS BIGINT), 0) AS named_delay
    FROM resolver_documents
    QUALIFY attempt < 6
), used AS (
    SELECT * FROM tries QUALIFY attempt <= coalesce(min(attempt) FILTER (succeeded) OVER (PARTITION BY request), 6)
)
SELECT arg_min(call_id, attempt) AS first_call_id,
       CASE WHEN bool_or(succeeded) THEN 'ok' ELSE 'retry_failed' END AS outcome,
       max(call_id) FILTER (succeeded) AS ok_call_id,
       count(*)::INT AS attempts,
       sum(CASE WHEN succeeded THEN 0
                WHEN http_status = 429 THEN coalesce(named_delay, least(60, 2 << attempt))
                ELSE least(30, 1 << attempt) END)::BIGINT AS wait_seconds
FROM used
GROUP BY request
