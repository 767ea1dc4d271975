WITH patterns AS (
    SELECT *, '(?i)(^|[^\pL\pN_])no[- _]*classified([^\pL\pN_]|$)' AS narrow,
           '(?i)(^|[^\pL\pN_])((no|not)[- _]*classified|unclassified|no[- _]*clasificado|sin[- _]*clasificar'
               || '|not[- _]*set|undefined|n/?a)([^\pL\pN_]|$)' AS broad
    FROM (SELECT DISTINCT unnest([feed_brand, advertiser, brand, raw_brand]) AS name FROM ad_brands)
    WHERE regexp_matches(name, '(?i)clas|set|undefined|(^|[^\pL])n/?a')
), placeholders AS (
    SELECT name, regexp_matches(name, narrow) AS is_narrow FROM patterns WHERE regexp_matches(name, broad)
)
SELECT row_id,
       (feed_brand IN (SELECT name FROM placeholders WHERE is_narrow)) IS TRUE AS narrow_drop,
       EXISTS (SELECT 1 FROM placeholders WHERE name IN (feed_brand, advertiser)) AS broad_drop,
       EXISTS (SELECT 1 FROM placeholders WHERE name IN (feed_brand, brand, raw_brand)) AS pooled
FROM ad_brands
