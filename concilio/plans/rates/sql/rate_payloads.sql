SELECT *, CASE WHEN json_valid(reply) THEN reply END AS payload,
       coalesce(json_extract(payload, '$.success')::VARCHAR = 'true', false) AS succeeded
FROM service_calls
WHERE service IN ('rates_live', 'rates_historical')
