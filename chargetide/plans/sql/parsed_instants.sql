-- Each distinct text of time_texts with the UTC instant that it names, if any.
WITH trimmed AS (SELECT DISTINCT text, trim(text, ' ') AS t FROM time_texts)
SELECT text,
    CASE
        WHEN regexp_matches(t, '^0000|, .* 0000 ') THEN NULL
        WHEN regexp_full_match(t,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN try_cast(regexp_replace(t, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                - to_minutes(CASE WHEN regexp_matches(t, '[+-]\d\d:\d\d$')
                    THEN (t[-6] || '1')::INT * (60 * t[-5:-4]::INT + t[-2:]::INT) ELSE 0 END)
        WHEN regexp_full_match(t, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d\d [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d GMT')
            THEN try_strptime(t[6:], '%d %b %Y %H:%M:%S GMT')
    END AS instant
FROM trimmed
