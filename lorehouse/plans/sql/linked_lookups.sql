SELECT
    *,
    coalesce(json_extract_string(try_cast(damage_relations AS JSON), '$.no_damage_to[*].name'), []) AS spared,
    coalesce(
        json_extract_string(try_cast(damage_relations AS JSON), '$.double_damage_to[*].name'), []
    ) AS doubled,
    coalesce(json_extract_string(try_cast(damage_relations AS JSON), '$.half_damage_to[*].name'), []) AS halved
FROM raw_lookups
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint, code ORDER BY id) = 1
