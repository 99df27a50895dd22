-- DuckDB's parser allows trailing commas and NaN, so those are looked for outside the strings.
WITH pieces AS (
    SELECT *, regexp_extract(CASE
        WHEN contains(reply, '```json') THEN regexp_extract(reply, '(?s)```json(.*?)(```|$)', 1)
        WHEN contains(reply, '```') THEN regexp_extract(reply, '(?s)```(.*?)(```|$)', 1)
        ELSE reply END, '(?s)\{.*\}') AS piece
    FROM advice_replies
), chosen AS (
    SELECT network_id, step, kind, count(DISTINCT reply_id) AS replies,
        min({'attempt': attempt, 'reply_id': reply_id, 'piece': piece}) FILTER (json_valid(piece)
            AND NOT regexp_matches(regexp_replace(piece, '"([^"\\]|\\.)*"', '""', 'g'),
                ',\s*[\]}]|(?i)nan|inf')) AS best
    FROM pieces GROUP BY ALL
)
SELECT network_id, step, kind, replies, best.reply_id, best.attempt, best.piece AS advice_json FROM chosen
