-- uses: extract_advice
-- The top-level members of every readable reply; of repeated names, the last.
SELECT network_id, step, kind, title, content
FROM (
    SELECT *, unnest(json_keys(advice_json)) AS title, unnest(json_extract(advice_json, '$.*')) AS content,
        generate_subscripts(json_keys(advice_json), 1) AS place
    FROM extract_advice
)
QUALIFY row_number() OVER (PARTITION BY network_id, step, kind, title ORDER BY place DESC) = 1
