WITH placed AS (
    SELECT *,
           coalesce(list_position(names, 'marca'),
                    list_position([contains(name, 'marca') FOR name IN names], true)) AS alias_at,
           coalesce(list_position(names, 'marca limpio'), list_position(names, 'marca limpia'),
                    list_position([regexp_matches(name, 'limpio|limpia|estandar') FOR name IN names], true)) AS clean_at,
           coalesce(list_position(names, 'anunciante'),
                    list_position([contains(name, 'anunc') FOR name IN names], true)) AS advertiser_at
    FROM landing_lines
    WHERE folder = 'brand_sheets' AND is_record
)
SELECT file_name, line_no, cells[alias_at] AS brand_alias, cells[clean_at] AS clean_brand,
       cells[advertiser_at] AS advertiser
FROM placed
WHERE clean_at IS NOT NULL AND advertiser_at IS NOT NULL AND regexp_matches(brand_alias, '[^\pZ\t-\r\x85]')
