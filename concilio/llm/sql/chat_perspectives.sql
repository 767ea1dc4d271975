WITH turns AS (
    SELECT DISTINCT conv_id, CAST(0 AS BIGINT) AS part, turn,
           coalesce(nullif(trim(role), ''), 'unknown') AS speaker,
           regexp_replace(coalesce(text, ''), '<(\|im_(start|end)\|>)', '< \1', 'g') AS said
    FROM conversations
), participants AS (
    SELECT DISTINCT conv_id, part, speaker AS participant FROM turns WHERE speaker <> 'system'
), rendered AS (
    SELECT *, said || '<|im_end|>' AS body,
           CASE speaker WHEN 'system' THEN 'system' WHEN participant THEN 'assistant'
                        ELSE 'user name=' || speaker END AS heading,
           '<|im_start|>' || heading || chr(10) || body || chr(10) AS line
    FROM turns JOIN participants USING (conv_id, part)
), placed AS (
    SELECT *, CAST(sum(length(line)) OVER so_far - 1 AS BIGINT) AS body_end
    FROM rendered
    WINDOW so_far AS (PARTITION BY conv_id, part, participant ORDER BY turn NULLS FIRST, speaker, said)
)
SELECT conv_id, part, participant, count(*) AS n_turns,
       string_agg(line, '' ORDER BY body_end) AS text,
       list({'start': body_end - length(body), 'end': body_end} ORDER BY body_end)
           FILTER (speaker = participant) AS mask,
       CAST(sum(length(body)) FILTER (speaker = participant) AS BIGINT) AS n_trained_chars
FROM placed
GROUP BY conv_id, part, participant
