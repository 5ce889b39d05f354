-- needs: model_code
WITH words AS (
    SELECT
        unique_id,
        unnest(regexp_extract_all(lower(code), 'partition by[ \t\r\n(]|[\pL\pN_]+[ \t\r\n(]?')) AS word
    FROM model_code
),
points AS (
    SELECT
        unique_id,
        sum(
            CASE
                WHEN word[:-2] IN ('and', 'or') THEN 1
                WHEN word[:-2] = 'when' THEN 5
                WHEN word[:-2] IN (
                    'coalesce', 'distinct', 'greatest', 'least', 'group', 'join', 'order', 'select', 'where'
                )
                    THEN 10
                WHEN word[:-2] = 'having' THEN 20
                WHEN word[:-2] IN ('flatten', 'unnest', 'pivot', 'qualify', 'partition by') THEN 30
            END
        ) AS tenths
    FROM words
    WHERE regexp_matches(word, '[ \t\r\n(]$')
    GROUP BY unique_id
)
SELECT
    unique_id,
    len(string_split(written, chr(10))) AS number_lines,
    coalesce(tenths, 0) / 10 AS sql_complexity
FROM model_code
LEFT JOIN points USING (unique_id)
