WITH parsed AS (
    SELECT
        id AS creature_id,
        name AS creature_name,
        try_cast(species AS JSON) AS species,
        try_cast(regexp_extract(COLUMNS(['height', 'weight', 'base_experience']), '^\d{1,18}$') AS BIGINT),
        coalesce(json_extract(try_cast(COLUMNS(['types', 'stats', 'abilities', 'moves']) AS JSON), '$[*]'), [])
    FROM raw_creatures
),
stat_texts AS (
    SELECT creature_id, stat ->> '$.stat.name' AS name, stat ->> 'base_stat' AS base_stat
    FROM (SELECT creature_id, unnest(stats) AS stat FROM parsed)
),
stat_values AS (
    SELECT creature_id, name, try_cast(regexp_extract(base_stat, '^\d{1,18}$') AS BIGINT) AS points
    FROM stat_texts
),
stat_columns AS (
    SELECT
        creature_id,
        sum(points)::BIGINT AS total_base_stats,
        sum(if(name = 'hp', points, 0))::BIGINT AS base_stat_hp,
        max(points) FILTER (name = 'hp') AS hp,
        max(points) FILTER (name = 'attack') AS attack,
        max(points) FILTER (name = 'defense') AS defense,
        max(points) FILTER (name = 'special-attack') AS special_attack,
        max(points) FILTER (name = 'special-defense') AS special_defense,
        max(points) FILTER (name = 'speed') AS speed
    FROM stat_values
    WHERE points IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    [t ->> '$.type.name' FOR t IN types IF regexp_full_match(t ->> 'slot', '0{0,17}1')][1] AS primary_type,
    [t ->> '$.type.name' FOR t IN types IF regexp_full_match(t ->> 'slot', '0{0,17}2')][1] AS secondary_type,
    try_cast(regexp_extract(species ->> 'url', '/generation/(\d+)/', 1) AS BIGINT) AS generation_number,
    coalesce(json_extract(species, '$.is_legendary')::VARCHAR = 'true', false) AS is_legendary,
    coalesce(json_extract(species, '$.is_mythical')::VARCHAR = 'true', false) AS is_mythical
FROM parsed
LEFT JOIN stat_columns USING (creature_id)
