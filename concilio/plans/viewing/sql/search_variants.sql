WITH cases AS (
    SELECT DISTINCT title, release_year, title_type FROM viewing WHERE external_id IS NULL
), parts AS (
    SELECT *, coalesce(regexp_replace(title, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS t,
           coalesce(release_year::VARCHAR, '') AS y,
           coalesce(regexp_replace(title_type, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS k,
           CASE WHEN k = '' THEN []
                WHEN upper(k) IN ('SERIE', 'TV SERIES') THEN [k, 'tv series', 'series']
                WHEN upper(k) = 'MINISERIE' THEN [k, 'miniseries']
                WHEN upper(k) = 'EPISODIO' THEN [k, 'tv episode', 'episode']
                WHEN upper(k) IN ('PELICULA', 'FILM') THEN [k, 'feature film', 'movie']
                WHEN upper(k) = 'DOCUMENTAL' THEN [k, 'documentary']
                ELSE [k] END AS terms
    FROM cases
), middles AS (
    SELECT *, [y] || flatten([[y || ' ' || term, term] FOR term IN terms]) AS middles FROM parts
), texts AS (
    SELECT *, ['"' || t || '" ' || middle || ' site:titles.example/title' FOR middle IN middles]
               || [concat_ws(', ', nullif(k, ''), nullif(t, ''), nullif(y, '')) || ', TITLES'] AS texts
    FROM middles
), listed AS (
    SELECT title, release_year, title_type, generate_subscripts(texts, 1) AS place,
           replace(unnest(texts), '  ', ' ') AS query_text
    FROM texts
)
SELECT title, release_year, title_type,
       (row_number() OVER (PARTITION BY title, release_year, title_type ORDER BY min(place)))::INT AS variant_no,
       query_text
FROM listed
GROUP BY title, release_year, title_type, query_text
