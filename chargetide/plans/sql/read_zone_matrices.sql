WITH files AS (
    SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM matrix_files
), lines AS (
    SELECT file_id, network_id, matrix_kind, string_split(lines[1], ',') AS titles,
        string_split(unnest(lines[2:]), ',') AS fields
    FROM files
), cells AS (
    SELECT *, unnest(range(2, len(titles) + 1)) AS place FROM lines
    WHERE regexp_full_match(fields[1], ' *\d{1,18} *')
)
SELECT file_id, network_id, matrix_kind, try_cast(fields[1] AS BIGINT) AS tick,
    try_cast(titles[place] AS BIGINT) AS zone_id,
    CASE WHEN regexp_full_match(fields[place], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(fields[place] AS DOUBLE)) THEN try_cast(fields[place] AS DOUBLE) END AS reading
FROM cells
WHERE regexp_full_match(titles[place], ' *\d{1,18} *')
