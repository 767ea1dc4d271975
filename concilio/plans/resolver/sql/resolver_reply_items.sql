WITH lists AS (
    SELECT call_id, json_type(document) = 'ARRAY' AS in_list,
           CASE WHEN in_list THEN json_extract(document, '$[*]') ELSE [document::JSON] END AS items
    FROM resolver_documents
), elements AS (
    SELECT call_id, (generate_subscripts(items, 1) - 1)::INT AS item_no, in_list, unnest(items) AS item FROM lists
)
SELECT call_id, item_no, in_list,
       TRY_CAST(regexp_extract(json_extract(item, '$.id')::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS case_id,
       CASE WHEN json_type(item, '$.brand') = 'VARCHAR' THEN json_extract_string(item, '$.brand') END AS ai_brand,
       CASE WHEN json_type(item, '$.advertiser') = 'VARCHAR' THEN json_extract_string(item, '$.advertiser') END
           AS ai_advertiser,
       TRY_CAST(regexp_extract(json_extract_string(item, '$.confidence'), '^[-+ .0-9eE]+$') AS DOUBLE) AS confidence,
       CASE WHEN json_type(item, '$.reason') = 'VARCHAR' THEN json_extract_string(item, '$.reason') END AS reason,
       CASE WHEN json_type(item, '$.sources') = 'VARCHAR' THEN json_extract_string(item, '$.sources') END AS sources
FROM elements
WHERE json_type(item) = 'OBJECT'
