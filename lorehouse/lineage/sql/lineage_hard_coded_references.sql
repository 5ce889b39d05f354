-- needs: model_code
WITH positions AS (
    SELECT unique_id, code, unnest(generate_series(1, length(code))) AS start
    FROM model_code
),
operands AS (
    SELECT unique_id, regexp_replace(code[start + 4:], '^\s+', '') AS rest
    FROM positions
    WHERE regexp_full_match(code[start:start + 4], '(?i)(from|join)\s')
        AND NOT regexp_matches(code[:start], '(?i)distinct\s.$')
),
named AS (
    SELECT DISTINCT
        unique_id,
        regexp_extract(rest, '^\S+') AS token,
        CASE
            WHEN regexp_full_match(
                token, replace('PART(\.PART){1,2}', 'PART', '[''"`[]?[\pL\pN_]+(-[\pL\pN_]+)?[]''"`]?')
            )
                THEN token
            WHEN regexp_full_match(token, '[''"`[][\pL\pN_]+-?[\pL\pN_]+[]''"`]') THEN token
            ELSE regexp_extract(
                rest,
                replace(
                    '(?i)^{{\s*var\s*\(ARG(,ARG)?\)\s*}}', 'ARG', '\s*(''[^''")]+''|"[^''")]+"|[^''"(),]+)\s*'
                )
            )
        END AS found
    FROM operands
)
SELECT
    unique_id,
    count(DISTINCT found) AS reference_count,
    string_agg(DISTINCT found, ', ' ORDER BY found) AS hard_coded_references
FROM named
WHERE found <> ''
GROUP BY unique_id
