-- needs: typed_creatures
SELECT
    creature_id,
    creature_name,
    coalesce(r.is_default IN ('true', 't', '1'), false) AS is_default,
    c.height,
    c.weight,
    c.base_experience,
    try_cast(regexp_extract(r.sort_order, '^\d{1,18}$') AS BIGINT) AS sort_order,
    primary_type,
    secondary_type,
    list_sort(list_distinct([t ->> '$.type.name' FOR t IN c.types])) AS type_names,
    hp,
    attack,
    defense,
    special_attack,
    special_defense,
    speed,
    base_stat_hp,
    total_base_stats,
    generation_number,
    is_legendary,
    is_mythical
FROM typed_creatures c
JOIN raw_creatures r ON r.id = creature_id
