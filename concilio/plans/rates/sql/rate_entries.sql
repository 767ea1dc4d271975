SELECT call_id, service, entry.key AS pair, right(entry.key, 3) AS currency,
       CASE WHEN entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(entry.value AS DOUBLE) END AS rate,
       json_extract_string(payload, '$.source') AS source_currency,
       make_timestamp((TRY_CAST(json_extract_string(payload, '$.timestamp') AS DOUBLE) * 1e6)::BIGINT) AS ts_utc
FROM rate_payloads, json_each(payload, '$.quotes') AS entry
WHERE succeeded AND json_type(payload, '$.quotes') = 'OBJECT'
