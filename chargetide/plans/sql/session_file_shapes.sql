-- Each file's shape and records. DuckDB's parser allows trailing commas and NaN, so those are looked for.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body)
        AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i)nan|inf')
        THEN body END::JSON AS doc
    FROM session_files
), arrays AS (
    SELECT *, CASE json_type(doc) WHEN 'ARRAY' THEN doc
        ELSE list_reverse(json_extract(doc, '$.*'))[list_position(list_reverse(json_keys(doc)),
            'sessions')] END AS records
    FROM documents
)
SELECT file_id, network_id, received_at, body, json_extract(records, '$[*]') AS records,
    CASE WHEN json_type(doc) = 'ARRAY' THEN 'array' WHEN json_type(records) = 'ARRAY' THEN 'wrapped'
        WHEN json_type(doc) = 'OBJECT' THEN 'no_sessions' ELSE 'unreadable' END AS shape
FROM arrays
