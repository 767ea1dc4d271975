SELECT url, count(*) AS n,
       nullif(regexp_extract(url, 'tt[0-9]{7,8}'), '') AS id_anywhere,
       nullif(regexp_extract(url, '/title/(tt[0-9]{7,8})', 1), '') AS id_after_title,
       [piece FOR piece IN string_split(url, '/') IF piece LIKE 'tt%'][1] AS id_segment
FROM search_results
WHERE url IS NOT NULL
GROUP BY url
