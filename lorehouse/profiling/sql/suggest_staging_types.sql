WITH cells AS (
    SELECT 'raw_people' AS table_name, column_name, cell
    FROM raw_people UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'raw_planets', column_name, cell
    FROM raw_planets UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'raw_species', column_name, cell
    FROM raw_species UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'raw_films', column_name, cell
    FROM raw_films UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'raw_craft', column_name, cell
    FROM raw_craft UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'raw_creatures', column_name, cell
    FROM raw_creatures UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'raw_moves', column_name, cell
    FROM raw_moves UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'raw_cards', column_name, cell
    FROM raw_cards UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'raw_packs', column_name, cell
    FROM raw_packs UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
),
readings AS (
    SELECT
        *,
        CASE
            WHEN cell IS NULL THEN 'null'
            WHEN cell IN ('', 'none', 'unknown', 'n/a', 'NaN') THEN 'placeholder'
            WHEN regexp_full_match(cell, '\d{1,18}') THEN 'whole_number'
            WHEN regexp_full_match(replace(cell, ',', ''), '\d{1,18}(\.\d+)?') THEN 'decimal'
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND try_cast(cell AS DATE) IS NOT NULL THEN 'date'
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?Z')
                AND try_cast(cell AS TIMESTAMPTZ) IS NOT NULL THEN 'instant'
            WHEN cell[1] IN ('[', '{') AND json_valid(cell) THEN 'json'
            ELSE 'text'
        END AS reading
    FROM cells
),
counted AS (
    SELECT
        table_name,
        column_name,
        count(*) FILTER (reading = 'null') AS null_count,
        count(*) FILTER (reading = 'placeholder') AS placeholder_count,
        count(*) FILTER (reading = 'whole_number') AS whole_number_count,
        count(*) FILTER (reading = 'decimal') AS decimal_count,
        count(*) FILTER (reading = 'date') AS date_count,
        count(*) FILTER (reading = 'instant') AS instant_count,
        count(*) FILTER (reading = 'json') AS json_count,
        count(*) FILTER (reading = 'text') AS text_count,
        0.9 * nullif(count(*) - null_count - placeholder_count, 0) AS enough
    FROM readings
    GROUP BY table_name, column_name
)
SELECT
    * EXCLUDE enough,
    CASE
        WHEN whole_number_count >= enough THEN 'bigint'
        WHEN whole_number_count + decimal_count >= enough THEN 'double'
        WHEN date_count >= enough THEN 'date'
        WHEN instant_count >= enough THEN 'timestamp'
        WHEN json_count >= enough THEN 'json'
        ELSE 'string'
    END AS suggested_type,
    null_count + placeholder_count = 0 AS suggest_not_null
FROM counted
