WITH parsed AS (
    SELECT
        id,
        name,
        try_cast(COLUMNS(['move_type', 'damage_class', 'generation', 'effect_entries']) AS JSON),
        try_cast(
            regexp_extract(
                COLUMNS(['power', 'pp', 'accuracy', 'priority', 'effect_chance']), '^\d{1,18}$'
            ) AS BIGINT
        )
    FROM raw_moves
)
SELECT
    id AS move_id,
    name AS move_name,
    power,
    pp,
    accuracy,
    priority,
    effect_chance,
    move_type ->> 'name' AS move_type,
    damage_class ->> 'name' AS damage_class,
    try_cast(regexp_extract_all(generation ->> 'url', 'generation/(\d+)/', 1)[-1] AS BIGINT) AS generation_id,
    [
        e ->> 'effect' FOR e IN json_extract(effect_entries, '$[*]') IF (e ->> '$.language.name') = 'en'
    ][1] AS effect_text
FROM parsed
