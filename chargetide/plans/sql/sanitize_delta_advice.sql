-- uses: extract_advice, advice_members
WITH items AS (
    SELECT *, if(json_type(content) = 'ARRAY', content -> 0, content) AS item,
        trim(item ->> '$', E' \t\n\r') AS text
    FROM advice_members WHERE title IN ('delta_epsilon', 'delta_alpha', 'delta_beta')
), numbers AS (
    SELECT *, CASE
        WHEN coalesce(json_type(content), 'NULL') IN ('NULL', 'OBJECT') OR content::VARCHAR = '[]' THEN 0
        WHEN json_type(item) = 'BOOLEAN' THEN (text = 'true')::INT
        WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(text AS DOUBLE) END AS x
    FROM items
), replies AS (
    SELECT network_id, step, count(advice_json) > 0 AND count(title) = count(x) AS accepted,
        coalesce(max(x) FILTER (title = 'delta_epsilon'), 0) AS e,
        coalesce(max(x) FILTER (title = 'delta_alpha'), 0) AS a,
        coalesce(max(x) FILTER (title = 'delta_beta'), 0) AS b
    FROM extract_advice LEFT JOIN numbers USING (network_id, step, kind) WHERE kind = 'delta' GROUP BY network_id, step
)
SELECT network_id, step, accepted, if(accepted, least(greatest(e, -0.05), 0.05), NULL) AS delta_epsilon,
    if(accepted, least(greatest(a, -0.1), 0.1), NULL) AS delta_alpha,
    if(accepted, least(greatest(b, -0.1), 0.1), NULL) AS delta_beta
FROM replies
