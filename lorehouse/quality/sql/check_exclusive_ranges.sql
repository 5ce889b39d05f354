-- needs: linked_packs
WITH spans AS (
    SELECT pack_code, min(slot) AS lower_bound, max(slot) + 1 AS upper_bound
    FROM (
        SELECT pack_code, try_cast(regexp_extract(pack_position, '^\d{1,18}$') AS BIGINT) AS slot
        FROM raw_cards
    )
    WHERE slot IS NOT NULL
    GROUP BY pack_code
)
SELECT
    pack_code,
    cycle_code,
    lower_bound,
    upper_bound,
    lead(lower_bound) OVER (
        PARTITION BY cycle_code ORDER BY lower_bound, upper_bound, pack_code
    ) AS next_lower_bound,
    if(upper_bound > next_lower_bound, 'overlap', 'gap') AS problem
FROM spans
JOIN linked_packs USING (pack_code)
WHERE cycle_code IS NOT NULL
QUALIFY upper_bound <> next_lower_bound
